-- with: cells
SELECT column_name, count(*) - count(value) AS n_missing, count(value) AS n, avg(value) AS mean,
    stddev_samp(value) AS std, if(min(value) = max(value), 1, stddev_pop(value)) AS scale,
    min(value) AS min_value, max(value) AS max_value
FROM cells
GROUP BY column_name
