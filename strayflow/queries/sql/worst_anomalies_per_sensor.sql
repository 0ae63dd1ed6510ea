SELECT
    sensor_id,
    (row_number() OVER (PARTITION BY sensor_id ORDER BY sq_dist DESC, conn_id))::INT AS place,
    conn_id,
    started_at,
    service,
    sq_dist,
    count(*) OVER (PARTITION BY sensor_id) AS anomaly_count
FROM live_once
WHERE is_anomaly
QUALIFY place <= 10
