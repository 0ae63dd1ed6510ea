SELECT
    file_name,
    width,
    CASE width WHEN 42 THEN 'labeled' WHEN 41 THEN 'unlabeled' ELSE 'refused' END AS kind,
    count(*) AS line_count,
    count(*) FILTER (line_text = '') AS empty_lines,
    count(*) FILTER (len(fields) <> width) AS ragged_lines,
    min(len(fields))::INT AS min_fields,
    max(len(fields))::INT AS max_fields
FROM checked_lines
GROUP BY file_name, width
