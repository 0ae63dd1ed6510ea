-- The scored live connections, without their copies.
SELECT DISTINCT conn_id, sensor_id, started_at, received_date, service, cluster_no, sq_dist, is_anomaly
FROM scores
WHERE source = 'live'
