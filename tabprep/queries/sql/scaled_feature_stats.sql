-- with: cells
SELECT model_id, column_name AS feature_name, (place - 1)::INT AS feature_index, count(value) AS n,
    avg(value) AS mean_before, stddev_samp(value) AS std_before,
    avg((value - mean) / scale) AS mean_after, stddev_pop((value - mean) / scale) AS std_after
FROM cells
JOIN (
    SELECT model_id, unnest(feature_names) AS column_name, generate_subscripts(feature_names, 1) AS place,
        unnest(scaler_mean) AS mean, unnest(scaler_scale) AS scale
    FROM stored_models
) USING (column_name)
GROUP BY model_id, column_name, place
