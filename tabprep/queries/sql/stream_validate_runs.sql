-- with: cells, run_drift
SELECT *
FROM (
    SELECT run_id, count(DISTINCT sample_id) AS n_rows, count(*) - count(value) AS n_missing,
        count(*) FILTER (value < min_value OR value > max_value) AS n_out_of_range
    FROM cells LEFT JOIN column_rules USING (column_name)
    GROUP BY run_id
)
LEFT JOIN (
    SELECT run_id, coalesce(avg(score), 0) AS drift_score,
        coalesce(list(column_name ORDER BY column_name) FILTER (score > 0.1), []) AS drifted_columns
    FROM run_drift
    WHERE baseline_run_id IS NOT NULL
    GROUP BY run_id
) USING (run_id)
