-- The samples that each model can score, with their features in its order.
inputs AS (
    SELECT model_id, sample_id AS id, list(value ORDER BY place) AS features
    FROM cells
    JOIN (
        SELECT model_id, unnest(feature_names) AS column_name, generate_subscripts(feature_names, 1) AS place
        FROM stored_models
    ) USING (column_name)
    GROUP BY model_id, sample_id
    HAVING count(value) = count(*)
)
