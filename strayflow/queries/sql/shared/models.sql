-- Every saved model with its parsed parts and its status.
WITH parsed AS (
    SELECT
        model_name,
        CASE WHEN json_valid(metadata_json) THEN metadata_json ELSE '{}' END AS metadata,
        try_cast(regexp_extract(json_extract(metadata, '$.k')::VARCHAR, '^[1-9][0-9]*$') AS INT) AS k,
        try_cast(regexp_extract(threshold_text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *([\r\n]|$)', 1) AS DOUBLE)
            AS number
    FROM saved_models
), gathered AS (
    SELECT
        model_name,
        list(cluster_no ORDER BY cluster_no) AS cluster_numbers,
        list(center ORDER BY cluster_no) AS centers,
        bool_and(len(center) = 70 AND len(list_filter(center, lambda x: isfinite(x))) = 70) AS well_formed
    FROM model_centers
    GROUP BY model_name
)
SELECT
    model_name,
    k,
    centers,
    CASE WHEN isfinite(number) THEN number END AS threshold,
    CASE
        WHEN k IS NULL THEN 'bad_metadata'
        WHEN len(centers) IS DISTINCT FROM k OR cluster_numbers <> range(len(centers)) THEN 'missing_centers'
        WHEN NOT well_formed THEN 'bad_center'
        WHEN threshold IS NULL THEN 'bad_threshold'
        ELSE 'sound'
    END AS status
FROM parsed
LEFT JOIN gathered USING (model_name)
