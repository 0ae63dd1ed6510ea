SELECT feature, value, row_count, tokens, list_transform(hashes, lambda h: (h % bucket_count)::INT) AS buckets
FROM (SELECT feature, value, bucket_count, count(*) AS row_count FROM text_cells WHERE source = 'live' GROUP BY ALL)
JOIN value_hashes USING (value)
