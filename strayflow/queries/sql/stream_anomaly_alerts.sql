SELECT conn_id, sensor_id, started_at, service, cluster_no, sq_dist FROM live_once WHERE is_anomaly
