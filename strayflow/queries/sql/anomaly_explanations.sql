WITH cells AS (
    SELECT conn_id, cluster_no, sq_dist, generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS own
    FROM (SELECT DISTINCT conn_id, cluster_no, sq_dist, features FROM scores WHERE source = 'live' AND is_anomaly)
), contributions AS (
    SELECT conn_id, sq_dist, field_no, feature, sum((own - value) ** 2) AS contribution
    FROM cells
    JOIN primary_slots USING (cluster_no, slot)
    JOIN slot_list USING (slot)
    GROUP BY ALL
)
SELECT
    conn_id,
    (row_number() OVER (PARTITION BY conn_id ORDER BY contribution DESC, field_no))::INT AS place,
    feature,
    contribution,
    coalesce(contribution / nullif(sq_dist, 0), 0) AS score_share
FROM contributions
QUALIFY place <= 3
