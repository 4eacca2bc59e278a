-- with: calls
SELECT * EXCLUDE (bound, reached), list(reached ORDER BY bound) AS buckets
FROM (
    SELECT date_trunc('minute', called_at) AS minute_start, count(*) AS n_requests,
        count(*) FILTER (status_code = 500) AS n_failed, coalesce(sum(latency ORDER BY call_id), 0) AS latency_sum,
        bound, count(*) FILTER (latency <= bound) AS reached
    FROM (SELECT *, unnest(bounds) AS bound FROM calls)
    GROUP BY minute_start, bound
)
GROUP BY ALL
