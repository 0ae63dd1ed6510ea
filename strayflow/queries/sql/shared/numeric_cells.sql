-- One row per connection and numeric feature.
SELECT
    source, scorable, conn_id, sensor_id,
    unnest((SELECT list(feature ORDER BY field_no) FROM feature_list WHERE kind <> 'string')) AS feature,
    unnest(numbers) AS value
FROM connections
