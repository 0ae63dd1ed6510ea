SELECT
    model_name,
    k,
    count(sq_dist) AS row_count,
    coalesce(sum(sq_dist), 0) AS wssse,
    (k - count(DISTINCT cluster_no))::INT AS empty_clusters
FROM models
LEFT JOIN (SELECT * FROM model_scores WHERE source = 'labeled') USING (model_name)
WHERE status = 'sound'
GROUP BY model_name, k
