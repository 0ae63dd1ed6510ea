SELECT conn_id, protocol_type_index, service_index, flag_index FROM onehot_vectors WHERE source = 'labeled'
