-- with: calls
SELECT hour_start, n, min(value) FILTER (percent = 50) AS p50, min(value) FILTER (percent = 95) AS p95,
    min(value) FILTER (percent = 99) AS p99
FROM (
    SELECT *, if(isinf(bound), 10, lower + (bound - lower) * (percent * n / 100 - before) / (reached - before)) AS value
    FROM (
        SELECT *, unnest([50, 95, 99]) AS percent,
            lag(bound, 1, 0) OVER ascending AS lower, lag(reached, 1, 0) OVER ascending AS before
        FROM (
            SELECT date_trunc('hour', called_at) AS hour_start, bound, count(latency) AS n,
                count(*) FILTER (latency <= bound) AS reached
            FROM (SELECT *, unnest(bounds) AS bound FROM calls)
            GROUP BY hour_start, bound
        )
        WINDOW ascending AS (PARTITION BY hour_start ORDER BY bound)
    )
    WHERE before * 100 < percent * n AND reached * 100 >= percent * n
)
GROUP BY hour_start, n
