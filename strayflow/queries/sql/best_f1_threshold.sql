WITH best AS (
    SELECT sq_dist AS threshold, coalesce(2 * tp / nullif(2 * tp + fp + (all_attacks - tp), 0), 0) AS train_f1
    FROM score_steps
    WHERE source = 'labeled' AND model_name = 'primary'
    ORDER BY train_f1 DESC, threshold DESC
    LIMIT 1
), counts AS (
    SELECT
        threshold,
        train_f1,
        count(*) FILTER (is_attack AND sq_dist > threshold) AS tp,
        count(*) FILTER (NOT is_attack AND NOT sq_dist > threshold) AS tn,
        count(*) FILTER (NOT is_attack AND sq_dist > threshold) AS fp,
        count(*) FILTER (is_attack AND NOT sq_dist > threshold) AS fn
    FROM best
    LEFT JOIN scores ON source = 'holdout'
    GROUP BY threshold, train_f1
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
