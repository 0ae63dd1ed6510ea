SELECT conn_id, sensor_id, cluster_no, sq_dist, is_anomaly FROM scores WHERE source = 'live'
UNION ALL
SELECT conn_id, sensor_id, NULL, NULL, NULL FROM connections WHERE source = 'live' AND NOT scorable
