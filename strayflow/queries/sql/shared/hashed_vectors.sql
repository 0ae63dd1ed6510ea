-- The 70-slot vector of every scorable connection.
SELECT
    source, conn_id, sensor_id, started_at, received_date, protocol_type, service, label, is_attack,
    list_concat(numbers[:1], p.in_8, s.in_16, f.in_8, numbers[2:]) AS features
FROM connections
JOIN value_hashes AS p ON p.value = protocol_type
JOIN value_hashes AS s ON s.value = service
JOIN value_hashes AS f ON f.value = flag
WHERE scorable
