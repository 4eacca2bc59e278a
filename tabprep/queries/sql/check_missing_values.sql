-- with: cells
SELECT run_id, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    n_missing / n_rows AS missing_rate, n_missing * 10 > n_rows AS over_limit,
    coalesce(required, false) AND n_missing > 0 AS breaks_required
FROM cells LEFT JOIN column_rules USING (column_name)
GROUP BY run_id, column_name, required
