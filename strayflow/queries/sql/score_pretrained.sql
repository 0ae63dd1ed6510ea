SELECT
    count(*) AS scored_rows,
    (SELECT count(*) FROM live_connections) - count(*) AS skipped_rows,
    (SELECT threshold FROM models WHERE model_name = 'primary') AS threshold,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM scores
WHERE source = 'live'
