SELECT
    file_name,
    line_no,
    line_text,
    len(fields)::INT AS field_count,
    CASE
        WHEN width NOT IN (41, 42) THEN 'file_width'
        WHEN field_count <> width THEN 'line_width'
        WHEN fields[fault] = '' THEN 'empty_field'
        ELSE 'bad_number'
    END AS reason,
    CASE WHEN reason IN ('empty_field', 'bad_number') THEN feature END AS feature
FROM checked_lines
LEFT JOIN feature_list ON field_no = fault
WHERE line_text <> '' AND NOT good
