WITH steps AS (
    SELECT sq_dist, sum(count(*)) OVER (ORDER BY sq_dist) AS so_far, sum(count(*)) OVER () AS total
    FROM scores
    WHERE source = 'labeled'
    GROUP BY sq_dist
)
SELECT conn_id, live.sq_dist, coalesce(so_far, 0)::BIGINT AS rows_below, coalesce(so_far / total, 0) AS share_below
FROM live_once AS live
ASOF LEFT JOIN steps ON live.sq_dist > steps.sq_dist
