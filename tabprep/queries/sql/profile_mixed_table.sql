SELECT column_name, if(column_name SIMILAR TO '.*(key|number)', 'int64', 'float64') AS dtype,
    count(*) - count(value) AS n_missing, count(value) AS n,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (
    SELECT column_name, CASE WHEN isfinite(value) THEN value END AS value
    FROM (SELECT COLUMNS(* EXCLUDE (l_returnflag, l_linestatus, l_shipdate))::DOUBLE FROM lineitem)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, if(column_name = 'l_shipdate', 'datetime64', 'object') AS dtype,
    count(*) - count(value) AS n_missing, count(value) AS n
FROM (SELECT l_returnflag, l_linestatus, l_shipdate::VARCHAR AS l_shipdate FROM lineitem)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
