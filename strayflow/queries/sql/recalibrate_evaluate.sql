WITH sided AS (
    SELECT * FROM scores JOIN portable_sides USING (conn_id) WHERE source = 'labeled'
), calibration AS (
    SELECT
        count(*) AS sample_rows,
        list(sq_dist ORDER BY sq_dist)[1 + floor(0.95::DOUBLE * (count(*) - 1))::BIGINT] AS cut
    FROM sided
    WHERE in_sample
), counts AS (
    SELECT
        (SELECT count(*) FROM sided WHERE side = 'train') AS train_rows,
        count(*) AS test_rows,
        (SELECT sample_rows FROM calibration) AS sample_rows,
        (SELECT cut FROM calibration) AS threshold,
        count(*) FILTER (is_attack AND flagged) AS tp,
        count(*) FILTER (NOT is_attack AND NOT flagged) AS tn,
        count(*) FILTER (NOT is_attack AND flagged) AS fp,
        count(*) FILTER (is_attack AND NOT flagged) AS fn
    FROM (SELECT is_attack, sq_dist > (SELECT cut FROM calibration) AS flagged FROM sided WHERE side = 'test')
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
