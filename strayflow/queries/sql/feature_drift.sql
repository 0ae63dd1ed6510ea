WITH cells AS (
    SELECT source, feature, value AS number FROM numeric_cells WHERE scorable
    UNION ALL BY NAME SELECT source, feature, value AS text FROM text_cells WHERE scorable
), counts AS (
    SELECT
        feature, number, text,
        count(*) FILTER (source = 'labeled') AS trained,
        count(*) FILTER (source = 'live') AS live
    FROM cells
    GROUP BY ALL
), gaps AS (
    SELECT
        feature,
        trained / nullif(sum(trained) OVER whole, 0) - live / nullif(sum(live) OVER whole, 0) AS gap,
        sum(trained) OVER so_far / nullif(sum(trained) OVER whole, 0)
            - sum(live) OVER so_far / nullif(sum(live) OVER whole, 0) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY number)
)
SELECT
    feature,
    CASE kind WHEN 'string' THEN 'total_variation' ELSE 'ks' END AS measure,
    CASE kind WHEN 'string' THEN sum(abs(gap)) / 2 ELSE max(abs(cumulative_gap)) END AS distance
FROM feature_list
LEFT JOIN gaps USING (feature)
GROUP BY feature, kind
