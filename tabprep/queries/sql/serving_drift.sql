-- with: requests, request_values
SELECT model_id, feature_name, count(*) AS n, avg(value) AS mean, baseline_mean,
    if(baseline_mean = 0, 0, abs(mean - baseline_mean) / baseline_mean) AS score, score > 0.1 AS drifted,
    (mean - baseline_mean) / scale AS scaled_mean
FROM request_values
GROUP BY model_id, feature_name, baseline_mean, scale
