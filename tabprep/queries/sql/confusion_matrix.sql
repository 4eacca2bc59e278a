-- with: cells, sample_inputs, answers, class_scores
SELECT model_id, actual, predicted, coalesce(n_rows, 0) AS n_rows
FROM (SELECT model_id, class AS actual FROM classes)
JOIN (SELECT model_id, class AS predicted FROM classes) USING (model_id)
LEFT JOIN (
    SELECT model_id, target AS actual, prediction AS predicted, count(*) AS n_rows FROM judged GROUP BY ALL
) USING (model_id, actual, predicted)
