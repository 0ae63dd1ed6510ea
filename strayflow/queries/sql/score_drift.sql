WITH deciles AS (
    SELECT list_transform(range(1, 10), lambda j: sorted[1 + j * (len(sorted) - 1) // 10]) AS cuts
    FROM (SELECT list(sq_dist ORDER BY sq_dist) AS sorted FROM scores WHERE source = 'labeled')
), binned AS (
    SELECT source, received_date, is_anomaly, len(list_filter(cuts, lambda cut: cut < sq_dist)) AS bin
    FROM scores, deciles
), shares AS (
    SELECT
        *,
        list_transform(range(10), lambda b: greatest(len(list_filter(bins, lambda x: x = b)) / len(bins), 0.0001))
            AS shares
    FROM (
        SELECT source, received_date, list(bin) AS bins, avg(is_anomaly::INT) AS anomaly_rate FROM binned GROUP BY ALL
    )
)
SELECT
    live.received_date,
    len(live.bins) AS scored_rows,
    live.anomaly_rate,
    list_sum(list_transform(trained.shares, lambda b, i: (live.shares[i] - b) * ln(live.shares[i] / b))) AS psi
FROM shares AS live
LEFT JOIN shares AS trained ON trained.source = 'labeled'
WHERE live.source = 'live'
