SELECT
    cluster_no,
    label,
    count(*) AS row_count,
    count(*) FILTER (is_anomaly) AS flagged_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS cluster_share,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM scores
WHERE source = 'labeled'
GROUP BY cluster_no, label
