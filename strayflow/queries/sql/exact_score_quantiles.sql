SELECT
    "percent",
    len(sorted) AS scored_rows,
    sorted[1 + floor("percent" / 100 * (len(sorted) - 1))::BIGINT] AS threshold,
    len(list_filter(sorted, lambda score: score > threshold)) AS rows_above
FROM (SELECT unnest([50, 90, 95, 99]) AS "percent")
JOIN (SELECT list(sq_dist ORDER BY sq_dist) AS sorted FROM scores WHERE source = 'live') ON sorted IS NOT NULL
