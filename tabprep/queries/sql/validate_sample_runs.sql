-- with: cells, run_drift
SELECT run_id, max(c.n_rows) AS n_rows, sum(c.n_missing)::BIGINT AS n_missing, sum(c.n_issues)::INT AS n_issues,
    baseline_run_id,
    CASE WHEN baseline_run_id IS NOT NULL THEN coalesce(avg(score), 0) END AS drift_score,
    CASE WHEN baseline_run_id IS NOT NULL THEN coalesce(bool_or(score > 0.1), false) END AS drift_detected
FROM (
    SELECT run_id, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
        sign(count(*) FILTER (required AND value IS NULL)) + sign(count(*) FILTER (value < min_value))
            + sign(count(*) FILTER (value > max_value)) AS n_issues
    FROM cells LEFT JOIN column_rules USING (column_name)
    GROUP BY run_id, column_name
) AS c
JOIN run_drift USING (run_id, column_name)
GROUP BY run_id, baseline_run_id
