SELECT conn_id, features, label, is_attack FROM hashed_vectors WHERE source = 'labeled'
