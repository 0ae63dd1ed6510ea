-- The tokens of every text value in the connection tables and the captures.
SELECT
    value,
    CASE
        WHEN regexp_full_match(value, '[ \t\n\v\f\r]+') THEN []
        ELSE regexp_split_to_array(regexp_replace(lower(value), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]')
    END AS tokens
FROM (
    SELECT unnest(texts) AS value FROM connections
    UNION SELECT unnest(string_split(line_text, ',')[2:4]) FROM capture_lines
)
WHERE value IS NOT NULL
