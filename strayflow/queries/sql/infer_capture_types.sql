WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field
    FROM checked_lines
    WHERE width IN (41, 42) AND len(fields) = width
), kinds AS (
    SELECT *, CASE
        WHEN field = '' THEN 'empty'
        WHEN regexp_full_match(field, '-?[0-9]{1,18}') THEN 'whole'
        WHEN regexp_full_match(field, '-?[0-9]{1,18}\.[0-9]+') THEN 'fractional'
        ELSE 'text'
    END AS content
    FROM cells
)
SELECT
    file_name,
    field_no,
    coalesce(feature, 'label') AS column_name,
    CASE
        WHEN bool_or(content = 'text') OR bool_and(content = 'empty') THEN 'string'
        WHEN bool_or(content = 'fractional') THEN 'double'
        ELSE 'bigint'
    END AS inferred_type,
    count(*) FILTER (content = 'empty') AS empty_fields,
    count(*) FILTER (content = 'text') AS text_fields
FROM kinds
LEFT JOIN feature_list USING (field_no)
GROUP BY file_name, field_no, feature
