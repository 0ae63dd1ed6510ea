WITH cuts AS (
    SELECT
        cluster_no,
        count(*) AS train_rows,
        list(sq_dist ORDER BY sq_dist)[1 + floor(0.95::DOUBLE * (count(*) - 1))::BIGINT] AS threshold
    FROM scores
    WHERE source = 'labeled'
    GROUP BY cluster_no
)
SELECT
    cluster_no,
    coalesce(train_rows, 0) AS train_rows,
    threshold,
    count(sq_dist) AS live_rows,
    count(*) FILTER (sq_dist > threshold) AS anomaly_count
FROM model_centers
LEFT JOIN cuts USING (cluster_no)
LEFT JOIN (SELECT cluster_no, sq_dist FROM scores WHERE source = 'live') USING (cluster_no)
WHERE model_name = 'primary'
GROUP BY cluster_no, train_rows, threshold
