WITH counts AS (
    SELECT
        count(*) FILTER (is_attack AND is_anomaly) AS tp,
        count(*) FILTER (NOT is_attack AND NOT is_anomaly) AS tn,
        count(*) FILTER (NOT is_attack AND is_anomaly) AS fp,
        count(*) FILTER (is_attack AND NOT is_anomaly) AS fn
    FROM scores
    WHERE source = 'holdout'
), report AS (
    SELECT
        unnest([
            'TP', 'TN', 'FP', 'FN', 'Anomaly', 'False Positive Rate', 'Accuracy', 'Precision', 'Recall', 'F1-score'
        ]) AS metric,
        unnest([
            tp, tn, fp, fn, tp + fp, fp / nullif(fp + tn, 0), (tp + tn) / nullif(tp + tn + fp + fn, 0),
            tp / nullif(tp + fp, 0), tp / nullif(tp + fn, 0), 2 * tp / nullif(2 * tp + fp + fn, 0)
        ]) AS value
    FROM counts
)
SELECT metric, coalesce(value, 0) AS value FROM report
