-- Every scorable connection under every sound model.
SELECT
    vectors.*,
    model_name,
    list_transform(centers, lambda c: list_sum(list_transform(c, lambda x, i: (features[i] - x) ** 2))) AS distances,
    list_min(distances) AS sq_dist,
    list_position(distances, sq_dist) - 1 AS cluster_no,
    sq_dist > threshold AS is_anomaly
FROM hashed_vectors AS vectors
JOIN models ON status = 'sound'
