"""Connection record schema: 41 features and an optional label."""

# Feature names and types, in the order they appear in capture files and feature vectors.
FEATURE_TYPES = {
    "duration": "bigint",
    "protocol_type": "string",
    "service": "string",
    "flag": "string",
    "src_bytes": "bigint",
    "dst_bytes": "bigint",
    "land": "bigint",
    "wrong_fragment": "bigint",
    "urgent": "bigint",
    "hot": "bigint",
    "num_failed_logins": "bigint",
    "logged_in": "bigint",
    "num_compromised": "bigint",
    "root_shell": "bigint",
    "su_attempted": "bigint",
    "num_root": "bigint",
    "num_file_creations": "bigint",
    "num_shells": "bigint",
    "num_access_files": "bigint",
    "num_outbound_cmds": "bigint",
    "is_host_login": "bigint",
    "is_guest_login": "bigint",
    "count": "bigint",
    "srv_count": "bigint",
    "serror_rate": "double",
    "srv_serror_rate": "double",
    "rerror_rate": "double",
    "srv_rerror_rate": "double",
    "same_srv_rate": "double",
    "diff_srv_rate": "double",
    "srv_diff_host_rate": "double",
    "dst_host_count": "bigint",
    "dst_host_srv_count": "bigint",
    "dst_host_same_srv_rate": "double",
    "dst_host_diff_srv_rate": "double",
    "dst_host_same_src_port_rate": "double",
    "dst_host_srv_diff_host_rate": "double",
    "dst_host_serror_rate": "double",
    "dst_host_srv_serror_rate": "double",
    "dst_host_rerror_rate": "double",
    "dst_host_srv_rerror_rate": "double",
}

FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(
    name for name, dtype in FEATURE_TYPES.items() if dtype == "string"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)
FEATURES_DDL = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())

# Column counts of unlabelled and labelled capture files.
UNLABELED_WIDTH = len(FEATURES)
LABELED_WIDTH = UNLABELED_WIDTH + 1

# Label for benign traffic, including the trailing dot. Any other label, including null, is treated as an attack.
BENIGN_LABEL = "normal."

# Number of hash buckets per categorical feature in a hashed vector.
HASH_BUCKETS = {"protocol_type": 8, "service": 16, "flag": 8}
