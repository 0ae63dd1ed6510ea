-- Every coordinate of the primary model's centres.
SELECT cluster_no, (generate_subscripts(center, 1) - 1)::INT AS slot, unnest(center) AS value
FROM model_centers
WHERE model_name = 'primary'
