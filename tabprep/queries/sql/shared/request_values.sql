-- One row per accepted request and feature, beside the model's scaler.
request_values AS (
    SELECT model_id, date_trunc('hour', received_at) AS hour_start, unnest(feature_names) AS feature_name,
        unnest(features) AS value, unnest(scaler_mean) AS baseline_mean, unnest(scaler_scale) AS scale
    FROM requests JOIN stored_models USING (model_id)
    WHERE status = 'ok'
)
