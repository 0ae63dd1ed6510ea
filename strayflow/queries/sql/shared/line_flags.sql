-- Every capture line, with the primary model's flag if it is a good line.
SELECT *
FROM checked_lines
LEFT JOIN (
    SELECT
        file_name,
        line_no,
        list_min(list_transform(centers, lambda c: list_sum(list_transform(c, lambda x, i: (features[i] - x) ** 2))))
            > threshold AS is_anomaly
    FROM line_vectors
    JOIN models ON model_name = 'primary'
) USING (file_name, line_no)
