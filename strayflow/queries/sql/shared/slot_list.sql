-- The feature behind each of the 70 slots of a hashed vector.
SELECT (row_number() OVER (ORDER BY field_no, bucket_no) - 1)::INT AS slot, *
FROM (
    SELECT
        field_no,
        feature,
        unnest(CASE WHEN feature = 'service' THEN range(16) WHEN kind = 'string' THEN range(8) ELSE [NULL] END)::INT
            AS bucket_no
    FROM feature_list
)
