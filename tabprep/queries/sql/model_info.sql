SELECT model_id, algorithm AS model_type, len(feature_names)::INT AS feature_count, feature_names,
    row_number() OVER (ORDER BY trained_at DESC, model_id DESC) = 1 AS is_current
FROM stored_models
