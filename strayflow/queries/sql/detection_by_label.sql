WITH per_label AS (
    SELECT
        label,
        CASE WHEN label = 'normal.' THEN 'benign' ELSE coalesce(any_value(attack_family), 'unknown') END AS family,
        count(*) FILTER (source = 'labeled') > 0 AS in_training,
        count(*) FILTER (source = 'holdout') AS row_count,
        count(*) FILTER (source = 'holdout' AND is_anomaly) AS flagged_rows
    FROM scores
    LEFT JOIN attack_types ON attack_name || '.' = label
    GROUP BY label
)
SELECT
    label,
    family AS attack_family,
    in_training,
    row_count,
    flagged_rows,
    flagged_rows / row_count AS flagged_share,
    sum(flagged_rows) OVER (PARTITION BY family) / sum(row_count) OVER (PARTITION BY family) AS family_share
FROM per_label
WHERE row_count > 0
