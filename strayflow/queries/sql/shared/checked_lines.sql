-- Every capture line with its fields, its file's width, and the position of its first faulty feature.
WITH split AS (
    SELECT *, CASE WHEN line_text <> '' THEN string_split(line_text, ',') END AS fields FROM capture_lines
), widths AS (
    SELECT file_name, coalesce(arg_min(len(fields), line_no) FILTER (line_text <> ''), 0)::INT AS width
    FROM split
    GROUP BY file_name
), faults AS (
    SELECT file_name, line_no, min(field_no) AS fault
    FROM (SELECT file_name, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no FROM split)
    JOIN feature_list USING (field_no)
    WHERE field = ''
        OR kind = 'bigint' AND NOT regexp_full_match(field, '-?[0-9]{1,18}')
        OR kind = 'double' AND NOT regexp_full_match(field, '-?[0-9]{1,18}(\.[0-9]+)?')
    GROUP BY file_name, line_no
)
SELECT *, coalesce(width IN (41, 42) AND len(fields) = width AND fault IS NULL, false) AS good
FROM split
JOIN widths USING (file_name)
LEFT JOIN faults USING (file_name, line_no)
