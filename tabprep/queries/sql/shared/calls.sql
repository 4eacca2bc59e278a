-- Each call that reached scoring, once, beside the histogram's upper bounds in seconds.
calls AS (
    SELECT *, CASE WHEN status_code = 200 AND NOT isnan(duration_s) THEN duration_s END AS latency,
        [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, 'inf'::DOUBLE] AS bounds
    FROM (SELECT DISTINCT * FROM access_log)
    WHERE endpoint = '/predict' AND status_code IN (200, 500)
)
