-- with: cells, sample_inputs, answers, class_scores
SELECT model_id, band, count(*) AS n_rows, avg(confidence) AS mean_confidence, avg(hit) AS accuracy,
    sum(sum(hit)) OVER higher / sum(count(*)) OVER higher AS accuracy_from_band
FROM (SELECT *, least(floor(10 * confidence), 9)::INT AS band, (prediction = target)::INT AS hit FROM judged)
WHERE algorithm = 'logistic_regression'
GROUP BY model_id, band
WINDOW higher AS (PARTITION BY model_id ORDER BY band DESC)
