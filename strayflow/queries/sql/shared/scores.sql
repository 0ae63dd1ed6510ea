-- Every scorable connection under the primary model.
SELECT * EXCLUDE (model_name, distances) FROM model_scores WHERE model_name = 'primary'
