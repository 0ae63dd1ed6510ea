-- The rows of all three connection tables. Features are also gathered into lists, in feature order.
SELECT
    *,
    [protocol_type, service, flag] AS texts,
    [
        duration, src_bytes, dst_bytes, land, wrong_fragment, urgent, hot, num_failed_logins, logged_in,
        num_compromised, root_shell, su_attempted, num_root, num_file_creations, num_shells, num_access_files,
        num_outbound_cmds, is_host_login, is_guest_login, count, srv_count, serror_rate, srv_serror_rate,
        rerror_rate, srv_rerror_rate, same_srv_rate, diff_srv_rate, srv_diff_host_rate, dst_host_count,
        dst_host_srv_count, dst_host_same_srv_rate, dst_host_diff_srv_rate, dst_host_same_src_port_rate,
        dst_host_srv_diff_host_rate, dst_host_serror_rate, dst_host_srv_serror_rate, dst_host_rerror_rate,
        dst_host_srv_rerror_rate
    ]::DOUBLE[] AS numbers,
    list_count(texts) = 3 AND len(list_filter(numbers, lambda number: isfinite(number))) = 38 AS scorable,
    label IS DISTINCT FROM 'normal.' AS is_attack,
    received_at::DATE AS received_date
FROM (
    SELECT 'labeled' AS source, * FROM labeled_connections
    UNION ALL BY NAME SELECT 'holdout' AS source, * FROM holdout_connections
    UNION ALL BY NAME SELECT 'live' AS source, * FROM live_connections
)
