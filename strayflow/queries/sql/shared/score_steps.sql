-- Per table, model and distinct score: the attacks and benign rows at it, strictly above it, and in all.
SELECT
    *,
    (sum(attacks) OVER from_top - attacks)::BIGINT AS tp,
    (sum(benign) OVER from_top - benign)::BIGINT AS fp,
    (sum(attacks) OVER whole)::BIGINT AS all_attacks,
    (sum(benign) OVER whole)::BIGINT AS all_benign
FROM (
    SELECT
        source, model_name, sq_dist,
        count(*) FILTER (is_attack) AS attacks,
        count(*) FILTER (NOT is_attack) AS benign
    FROM model_scores
    WHERE source <> 'live'
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY source, model_name), from_top AS (PARTITION BY source, model_name ORDER BY sq_dist DESC)
