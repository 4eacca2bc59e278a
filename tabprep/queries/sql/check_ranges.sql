-- with: cells
SELECT run_id, column_name,
    count(*) FILTER (value < min_value) AS n_below, count(*) FILTER (value > max_value) AS n_above,
    min(value) FILTER (value < min_value) AS lowest, max(value) FILTER (value > max_value) AS highest
FROM cells JOIN column_rules USING (column_name)
GROUP BY run_id, column_name
HAVING n_below + n_above > 0
