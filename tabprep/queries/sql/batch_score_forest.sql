-- with: cells, sample_inputs, answers
SELECT model_id, id AS sample_id, prediction, probability, confidence FROM answers WHERE algorithm = 'random_forest'
