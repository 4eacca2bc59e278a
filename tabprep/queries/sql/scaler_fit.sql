-- with: cells
SELECT column_name AS feature_name, column_name[9:]::INT AS feature_index, count(value) AS n, avg(value) AS mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale, stddev_samp(value) AS sample_std
FROM cells
WHERE column_name != 'target'
GROUP BY column_name
