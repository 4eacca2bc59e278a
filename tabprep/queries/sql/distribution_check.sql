-- with: cells
SELECT run_id, column_name, baseline_run_id, n, baseline_n,
    max(abs(reached / nullif(n, 0) - baseline_reached / nullif(baseline_n, 0))) AS distance
FROM (
    SELECT pair.*, column_name,
        count(value) FILTER (cells.run_id = pair.run_id) OVER same AS n,
        count(value) FILTER (cells.run_id != pair.run_id) OVER same AS baseline_n,
        count(value) FILTER (cells.run_id = pair.run_id) OVER (same ORDER BY value) AS reached,
        count(value) FILTER (cells.run_id != pair.run_id) OVER (same ORDER BY value) AS baseline_reached
    FROM (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS baseline_run_id FROM samples GROUP BY run_id) AS pair
    JOIN cells ON cells.run_id BETWEEN pair.baseline_run_id AND pair.run_id
    WHERE column_name != 'target'
    WINDOW same AS (PARTITION BY pair.run_id, column_name)
)
GROUP BY ALL
