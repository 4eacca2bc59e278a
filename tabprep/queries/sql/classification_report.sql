-- with: cells, sample_inputs, answers, class_scores
SELECT model_id, class::VARCHAR AS entry, precision_score, recall_score, f1_score, support FROM class_scores
UNION ALL
SELECT model_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM class_scores
GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM class_scores
GROUP BY model_id
