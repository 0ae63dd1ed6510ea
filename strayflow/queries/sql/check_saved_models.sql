SELECT model_name, k, coalesce(len(centers), 0) AS center_count, threshold, status FROM models
