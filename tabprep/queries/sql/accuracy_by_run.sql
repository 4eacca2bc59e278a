-- with: cells, run_drift, sample_inputs, answers, class_scores
SELECT run_id, count(id) AS n_scored, avg((prediction = target)::INT) AS accuracy, avg(confidence) AS mean_confidence,
    drift_detected
FROM (SELECT run_id, coalesce(bool_or(score > 0.1), false) AS drift_detected FROM run_drift GROUP BY run_id)
LEFT JOIN (
    SELECT * FROM judged
    WHERE model_id = (SELECT first(model_id ORDER BY trained_at DESC, model_id DESC) FROM stored_models)
) USING (run_id)
GROUP BY run_id, drift_detected
