-- with: cells
SELECT sample_id, run_id,
    coalesce(list(column_name ORDER BY column_name) FILTER (value IS NULL), []) AS missing_required,
    coalesce(list(column_name ORDER BY column_name) FILTER (value IS NOT NULL), []) AS out_of_range
FROM cells JOIN column_rules USING (column_name)
WHERE (required AND value IS NULL) OR value < min_value OR value > max_value
GROUP BY sample_id, run_id
