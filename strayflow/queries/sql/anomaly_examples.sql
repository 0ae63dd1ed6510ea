SELECT conn_id, sq_dist FROM live_once WHERE is_anomaly ORDER BY conn_id LIMIT 10
