WITH counts AS (
    SELECT
        model_name,
        count(*) FILTER (is_attack AND is_anomaly) AS tp,
        count(*) FILTER (NOT is_attack AND NOT is_anomaly) AS tn,
        count(*) FILTER (NOT is_attack AND is_anomaly) AS fp,
        count(*) FILTER (is_attack AND NOT is_anomaly) AS fn
    FROM models
    LEFT JOIN (SELECT * FROM model_scores WHERE source = 'holdout') USING (model_name)
    WHERE status = 'sound'
    GROUP BY model_name
)
SELECT
    *,
    tp + fp AS anomaly,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
FROM counts
