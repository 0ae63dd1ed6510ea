-- Every scorable connection under the training vocabulary.
SELECT
    source,
    conn_id,
    p.value_index AS protocol_type_index,
    s.value_index AS service_index,
    f.value_index AS flag_index,
    list_where(['protocol_type', 'service', 'flag'], [p.value IS NULL, s.value IS NULL, f.value IS NULL])
        AS unseen_features,
    CASE WHEN unseen_features = [] THEN list_concat(numbers[:1], p.block, s.block, f.block, numbers[2:]) END AS features
FROM connections
LEFT JOIN vocabulary AS p ON p.feature = 'protocol_type' AND p.value = protocol_type
LEFT JOIN vocabulary AS s ON s.feature = 'service' AND s.value = service
LEFT JOIN vocabulary AS f ON f.feature = 'flag' AND f.value = flag
WHERE scorable
