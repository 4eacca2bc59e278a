-- with: cells
SELECT sample_id, run_id, list((value - mean) / scale ORDER BY column_name[9:]::INT) AS features
FROM cells
JOIN (
    SELECT run_id, column_name, if(min(value) = max(value), min(value), avg(value)) AS mean,
        if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM cells
    WHERE column_name != 'target'
    GROUP BY run_id, column_name
) USING (run_id, column_name)
GROUP BY sample_id, run_id
