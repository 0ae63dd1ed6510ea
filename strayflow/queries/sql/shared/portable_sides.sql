-- The split and the calibration sample of the labelled connections, from the MD5 of their ids.
SELECT
    conn_id,
    CASE WHEN ('0x' || md5('split:42:' || conn_id)[:8])::BIGINT % 10000 < 6000 THEN 'train' ELSE 'test' END AS side,
    side = 'train' AND ('0x' || md5('sample:42:' || conn_id)[:8])::BIGINT % 10000 < 1000 AS in_sample
FROM labeled_connections
