-- with: requests, answers
SELECT model_id, hour_start, n_requests, n_refused,
    list_transform(classes, lambda class: len(list_filter(predictions, lambda p: p = class))) AS class_counts,
    mean_confidence
FROM (
    SELECT requests.model_id, date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
        count(*) - count(prediction) AS n_refused, list(prediction) AS predictions, avg(confidence) AS mean_confidence
    FROM requests LEFT JOIN answers ON id = request_id
    GROUP BY 1, 2
)
JOIN stored_models USING (model_id)
