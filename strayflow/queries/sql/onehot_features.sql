SELECT conn_id, features FROM onehot_vectors WHERE source = 'labeled'
