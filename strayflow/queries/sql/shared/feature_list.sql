-- The 41 features with their positions and types.
SELECT *
FROM (VALUES
    (1, 'duration', 'bigint'), (2, 'protocol_type', 'string'), (3, 'service', 'string'), (4, 'flag', 'string'),
    (5, 'src_bytes', 'bigint'), (6, 'dst_bytes', 'bigint'), (7, 'land', 'bigint'), (8, 'wrong_fragment', 'bigint'),
    (9, 'urgent', 'bigint'), (10, 'hot', 'bigint'), (11, 'num_failed_logins', 'bigint'),
    (12, 'logged_in', 'bigint'), (13, 'num_compromised', 'bigint'), (14, 'root_shell', 'bigint'),
    (15, 'su_attempted', 'bigint'), (16, 'num_root', 'bigint'), (17, 'num_file_creations', 'bigint'),
    (18, 'num_shells', 'bigint'), (19, 'num_access_files', 'bigint'), (20, 'num_outbound_cmds', 'bigint'),
    (21, 'is_host_login', 'bigint'), (22, 'is_guest_login', 'bigint'), (23, 'count', 'bigint'),
    (24, 'srv_count', 'bigint'), (25, 'serror_rate', 'double'), (26, 'srv_serror_rate', 'double'),
    (27, 'rerror_rate', 'double'), (28, 'srv_rerror_rate', 'double'), (29, 'same_srv_rate', 'double'),
    (30, 'diff_srv_rate', 'double'), (31, 'srv_diff_host_rate', 'double'), (32, 'dst_host_count', 'bigint'),
    (33, 'dst_host_srv_count', 'bigint'), (34, 'dst_host_same_srv_rate', 'double'),
    (35, 'dst_host_diff_srv_rate', 'double'), (36, 'dst_host_same_src_port_rate', 'double'),
    (37, 'dst_host_srv_diff_host_rate', 'double'), (38, 'dst_host_serror_rate', 'double'),
    (39, 'dst_host_srv_serror_rate', 'double'), (40, 'dst_host_rerror_rate', 'double'),
    (41, 'dst_host_srv_rerror_rate', 'double')
) AS features (field_no, feature, kind)
