SELECT conn_id, features, cluster_no, sq_dist, label FROM scores WHERE source = 'holdout' AND is_anomaly
