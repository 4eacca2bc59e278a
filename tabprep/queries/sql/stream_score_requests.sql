-- with: requests, answers
SELECT id AS request_id, model_id, prediction, probability, confidence FROM answers
