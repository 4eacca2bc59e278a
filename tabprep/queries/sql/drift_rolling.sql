-- with: cells, run_drift
SELECT run_id, column_name, mean, baseline_mean, score, coalesce(score > 0.1, false) AS drifted FROM run_drift
