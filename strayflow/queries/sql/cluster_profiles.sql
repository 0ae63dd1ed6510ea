WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_no, service) AS service_rows FROM scores WHERE source = 'live'
)
SELECT
    cluster_no,
    count(sq_dist) AS row_count,
    coalesce(count(sq_dist) / nullif(sum(count(sq_dist)) OVER (), 0), 0) AS row_share,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    avg(sq_dist) AS mean_sq_dist,
    max(sq_dist) AS max_sq_dist,
    first(service ORDER BY service_rows DESC, service) AS top_service
FROM model_centers
LEFT JOIN members USING (cluster_no)
WHERE model_name = 'primary'
GROUP BY cluster_no
