SELECT conn_id, unseen_features, features FROM onehot_vectors WHERE source = 'holdout'
