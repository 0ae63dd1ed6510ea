WITH alerts AS (
    SELECT
        *,
        started_at > lag(started_at) OVER (PARTITION BY sensor_id ORDER BY started_at) + INTERVAL 10 MINUTE AS opens
    FROM live_once
    WHERE is_anomaly AND started_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY started_at) AS burst_no FROM alerts
)
SELECT
    sensor_id,
    min(started_at) AS first_started,
    max(started_at) AS last_started,
    count(*) AS anomaly_count,
    max(sq_dist) AS max_sq_dist
FROM numbered
GROUP BY sensor_id, burst_no
