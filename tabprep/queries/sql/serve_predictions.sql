-- with: requests, answers
SELECT request_id, status, prediction, probability, confidence FROM requests LEFT JOIN answers ON id = request_id
