WITH cuts AS (
    SELECT "percent", sorted[1 + floor("percent" / 100 * (len(sorted) - 1))::BIGINT] AS threshold
    FROM (SELECT unnest(range(80, 100))::INT AS "percent")
    JOIN (SELECT list(sq_dist ORDER BY sq_dist) AS sorted FROM scores WHERE source = 'labeled') ON sorted IS NOT NULL
), counts AS (
    SELECT
        "percent",
        threshold,
        count(*) FILTER (is_attack AND sq_dist > threshold) AS tp,
        count(*) FILTER (NOT is_attack AND NOT sq_dist > threshold) AS tn,
        count(*) FILTER (NOT is_attack AND sq_dist > threshold) AS fp,
        count(*) FILTER (is_attack AND NOT sq_dist > threshold) AS fn
    FROM cuts
    LEFT JOIN scores ON source = 'holdout'
    GROUP BY "percent", threshold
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
