-- One row per connection and text feature.
SELECT
    source, scorable, conn_id, sensor_id, received_at,
    unnest(['protocol_type', 'service', 'flag']) AS feature,
    unnest(texts) AS value,
    unnest([8, 16, 8]) AS bucket_count
FROM connections
