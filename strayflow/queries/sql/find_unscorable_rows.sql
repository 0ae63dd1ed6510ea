WITH faults AS (
    SELECT conn_id, feature, value IS NULL AS is_null
    FROM numeric_cells
    WHERE source = 'live' AND isfinite(value) IS NOT TRUE
    UNION
    SELECT conn_id, feature, true FROM text_cells WHERE source = 'live' AND value IS NULL
)
SELECT
    conn_id,
    sensor_id,
    coalesce(list(feature ORDER BY field_no) FILTER (is_null), []) AS null_features,
    coalesce(list(feature ORDER BY field_no) FILTER (NOT is_null), []) AS nonfinite_features,
    copies
FROM faults
JOIN feature_list USING (feature)
JOIN (SELECT conn_id, sensor_id, count(*) AS copies FROM live_connections GROUP BY ALL) USING (conn_id)
GROUP BY conn_id, sensor_id, copies
