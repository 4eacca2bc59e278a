-- with: calls
SELECT * EXCLUDE (bound, reached), list(reached ORDER BY bound) AS buckets
FROM (
    SELECT instance_name, count(*) AS requests_total, count(*) FILTER (status_code = 500) AS n_failed,
        count(latency) AS latency_count, coalesce(sum(latency ORDER BY call_id), 0) AS latency_sum,
        bound, count(*) FILTER (latency <= bound) AS reached
    FROM (SELECT *, unnest(bounds) AS bound FROM calls)
    GROUP BY instance_name, bound
)
GROUP BY ALL
