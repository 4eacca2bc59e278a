-- Each run's column means, scored against the run before.
run_drift AS (
    SELECT *,
        CASE WHEN mean IS NOT NULL THEN if(baseline_mean = 0, 0, abs(mean - baseline_mean) / baseline_mean) END AS score
    FROM (
        SELECT run_id, column_name, avg(value) AS mean,
            lag(avg(value)) OVER earlier AS baseline_mean, lag(run_id) OVER earlier AS baseline_run_id
        FROM cells
        GROUP BY run_id, column_name
        WINDOW earlier AS (PARTITION BY column_name ORDER BY run_id)
    )
)
