SELECT
    feature,
    value,
    count(DISTINCT conn_id) AS connection_count,
    count(DISTINCT sensor_id) AS sensor_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM text_cells
ANTI JOIN vocabulary USING (feature, value)
WHERE source = 'live' AND scorable
GROUP BY feature, value
