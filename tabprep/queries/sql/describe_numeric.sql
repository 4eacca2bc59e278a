-- with: cells
SELECT column_name, count(*) - count(value) AS n_missing, count(value) AS n,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM cells
GROUP BY column_name
