WITH cuts AS (
    SELECT sensor_id, list(sq_dist ORDER BY sq_dist)[1 + floor(0.95::DOUBLE * (count(*) - 1))::BIGINT] AS threshold
    FROM live_once
    GROUP BY sensor_id
)
SELECT
    sensor_id,
    count(*) AS scored_rows,
    threshold,
    count(*) FILTER (sq_dist > threshold) AS rows_above,
    count(*) FILTER (is_anomaly) AS flagged_rows
FROM live_once
JOIN cuts USING (sensor_id)
GROUP BY sensor_id, threshold
