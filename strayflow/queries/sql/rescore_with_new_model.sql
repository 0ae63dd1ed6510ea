WITH once AS (
    SELECT DISTINCT model_name, conn_id, sensor_id, sq_dist, is_anomaly FROM model_scores WHERE source = 'live'
)
SELECT
    conn_id,
    sensor_id,
    CASE WHEN earlier.is_anomaly AND later.is_anomaly THEN 'kept' WHEN later.is_anomaly THEN 'new' ELSE 'cleared' END
        AS status,
    CASE WHEN earlier.is_anomaly THEN earlier.sq_dist END AS old_sq_dist,
    later.sq_dist AS new_sq_dist
FROM once AS earlier
JOIN once AS later USING (conn_id, sensor_id)
WHERE earlier.model_name = 'primary' AND later.model_name = 'candidate' AND (earlier.is_anomaly OR later.is_anomaly)
