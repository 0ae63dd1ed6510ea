SELECT
    tp + fp AS flagged_rows,
    sq_dist AS threshold,
    tp,
    fp,
    coalesce(tp / nullif(all_attacks, 0), 0) AS recall,
    coalesce(fp / nullif(all_benign, 0), 0) AS false_positive_rate,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision"
FROM score_steps
WHERE source = 'holdout' AND model_name = 'primary'
