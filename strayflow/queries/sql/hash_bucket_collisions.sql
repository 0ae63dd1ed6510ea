WITH token_counts AS (
    SELECT feature, hash % bucket_count AS bucket_no, token, count(*) AS uses
    FROM (
        SELECT feature, bucket_count, unnest(tokens) AS token
        FROM text_cells
        JOIN value_tokens USING (value)
        WHERE source = 'labeled'
    )
    JOIN token_hashes USING (token)
    GROUP BY ALL
), buckets AS (
    SELECT feature, unnest(range(bucket_count))::INT AS bucket_no
    FROM (VALUES ('protocol_type', 8), ('service', 16), ('flag', 8)) AS widths (feature, bucket_count)
)
SELECT
    feature,
    bucket_no,
    count(token) AS distinct_tokens,
    coalesce(sum(uses), 0)::BIGINT AS occurrences,
    first(token ORDER BY uses DESC, token) AS top_token,
    coalesce(sum(uses) - max(uses), 0)::BIGINT AS collided
FROM buckets
LEFT JOIN token_counts USING (feature, bucket_no)
GROUP BY feature, bucket_no
