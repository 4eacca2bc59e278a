-- with: cells
SELECT class AS target, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min_value, median(value) AS median, max(value) AS max_value
FROM cells
WHERE class IS NOT NULL AND column_name != 'target'
GROUP BY class, column_name
