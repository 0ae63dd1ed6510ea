SELECT
    sensor_id,
    date_trunc('hour', started_at) AS hour_start,
    count(*) AS scored_rows,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    anomaly_count / scored_rows AS anomaly_rate,
    max(sq_dist) AS max_sq_dist
FROM live_once
WHERE started_at IS NOT NULL
GROUP BY sensor_id, hour_start
