-- The hashes of each value's tokens, and their counts in 8 and in 16 buckets.
SELECT
    value,
    tokens,
    coalesce(found, []) AS hashes,
    list_transform(range(8), lambda b: len(list_filter(hashes, lambda h: h % 8 = b))::DOUBLE) AS in_8,
    list_transform(range(16), lambda b: len(list_filter(hashes, lambda h: h % 16 = b))::DOUBLE) AS in_16
FROM value_tokens
LEFT JOIN (
    SELECT value, list(hash ORDER BY place) AS found
    FROM (SELECT value, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM value_tokens)
    JOIN token_hashes USING (token)
    GROUP BY value
) USING (value)
