-- The 70-slot vector of every good capture line.
SELECT
    file_name,
    line_no,
    list_concat(try_cast(fields[:1] AS DOUBLE[]), p.in_8, s.in_16, f.in_8, try_cast(fields[5:41] AS DOUBLE[]))
        AS features
FROM checked_lines
JOIN value_hashes AS p ON p.value = fields[2]
JOIN value_hashes AS s ON s.value = fields[3]
JOIN value_hashes AS f ON f.value = fields[4]
WHERE good
