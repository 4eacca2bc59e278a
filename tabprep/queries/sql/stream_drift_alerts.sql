-- with: requests, request_values
SELECT model_id, hour_start, feature_name, count(*) AS n, avg(value) AS mean,
    if(baseline_mean = 0, 0, abs(mean - baseline_mean) / baseline_mean) AS score
FROM request_values
GROUP BY model_id, hour_start, feature_name, baseline_mean
HAVING score > 0.1
