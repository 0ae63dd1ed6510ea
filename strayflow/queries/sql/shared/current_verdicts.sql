-- The latest verdict on each connection.
SELECT *, label IS DISTINCT FROM 'normal.' AS is_attack
FROM verdicts
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY decided_at DESC, verdict_id DESC) = 1
