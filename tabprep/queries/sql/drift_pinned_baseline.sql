-- with: cells
SELECT column_name, pinned AS baseline_run_id, any_value(base) AS baseline_mean, count(score) AS n_compared,
    count(*) FILTER (score > 0.1) AS n_drifted, min(run_id) FILTER (score > 0.1) AS first_drifted_run_id,
    max(score) AS max_score, arg_max(score, run_id) FILTER (score IS NOT NULL) AS latest_score
FROM (
    SELECT *,
        min(run_id) FILTER (mean IS NOT NULL) OVER same AS pinned,
        arg_min(mean, run_id) FILTER (mean IS NOT NULL) OVER same AS base,
        CASE WHEN run_id > pinned AND mean IS NOT NULL THEN if(base = 0, 0, abs(mean - base) / abs(base)) END AS score
    FROM (SELECT run_id, column_name, avg(value) AS mean FROM cells GROUP BY 1, 2)
    WINDOW same AS (PARTITION BY column_name)
)
GROUP BY column_name, pinned
