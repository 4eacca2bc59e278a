-- with: cells, sample_inputs, answers
SELECT model_a, model_b, count(a) AS n_both, count(*) FILTER (a = b) AS n_agree,
    count(*) FILTER (a = target AND b != target) AS only_a_right,
    count(*) FILTER (b = target AND a != target) AS only_b_right, n_agree / nullif(n_both, 0) AS agreement
FROM (
    SELECT a.model_id AS model_a, b.model_id AS model_b
    FROM stored_models AS a JOIN stored_models AS b ON a.model_id < b.model_id
)
LEFT JOIN (
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.prediction AS a, b.prediction AS b, target
    FROM answers AS a JOIN answers AS b USING (id) JOIN samples ON id = sample_id
) USING (model_a, model_b)
GROUP BY model_a, model_b
