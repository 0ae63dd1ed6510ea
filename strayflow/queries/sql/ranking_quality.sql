SELECT
    model_name,
    coalesce(sum(attacks), 0)::BIGINT AS attack_rows,
    coalesce(sum(benign), 0)::BIGINT AS benign_rows,
    sum(benign * (tp + attacks / 2)) / nullif(attack_rows * benign_rows, 0) AS roc_auc,
    CASE WHEN attack_rows * benign_rows > 0
        THEN sum(attacks * (tp + attacks) / (tp + fp + attacks + benign)) / attack_rows END AS average_precision
FROM (SELECT unnest(['primary', 'candidate']) AS model_name)
LEFT JOIN (SELECT * FROM score_steps WHERE source = 'holdout') USING (model_name)
GROUP BY model_name
