-- with: cells, sample_inputs, answers, class_scores
SELECT model_id, coalesce(sum(support), 0)::BIGINT AS n_scored,
    (SELECT count(*) FROM samples) - coalesce(sum(support), 0)::BIGINT AS n_skipped,
    sum(hits) / sum(support) AS accuracy, avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall,
    avg(f1_score) AS macro_f1, sum(f1_score * support) / sum(support) AS weighted_f1
FROM stored_models LEFT JOIN class_scores USING (model_id)
GROUP BY model_id
