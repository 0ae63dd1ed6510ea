WITH cuts AS (
    SELECT
        dates.received_date,
        count(*) AS history_rows,
        list(sq_dist ORDER BY sq_dist)[1 + floor(0.95::DOUBLE * (count(*) - 1))::BIGINT] AS threshold
    FROM (SELECT DISTINCT received_date FROM live_once) AS dates
    JOIN live_once AS history ON dates.received_date - history.received_date BETWEEN 1 AND 7
    GROUP BY dates.received_date
)
SELECT
    received_date,
    count(*) AS scored_rows,
    coalesce(history_rows, 0) AS history_rows,
    threshold,
    CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (sq_dist > threshold) END AS anomaly_count
FROM live_once
LEFT JOIN cuts USING (received_date)
GROUP BY received_date, history_rows, threshold
