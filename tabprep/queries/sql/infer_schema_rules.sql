-- with: files, file_cells, file_profile
SELECT feed_id, column_name, count(*) AS n_files, count(*) = any_value(feed_files) AS expected,
    sum(n_missing) = 0 AS required,
    CASE WHEN bool_or(dtype = 'object') THEN 'object' WHEN bool_or(dtype = 'float64') THEN 'float64' ELSE 'int64' END
        AS expected_dtype,
    CASE WHEN NOT bool_or(dtype = 'object') THEN min(lowest) END AS min_value,
    CASE WHEN NOT bool_or(dtype = 'object') THEN max(highest) END AS max_value
FROM (SELECT *, count(DISTINCT file_id) OVER (PARTITION BY feed_id) AS feed_files FROM file_profile WHERE n_rows > 0)
GROUP BY feed_id, column_name
