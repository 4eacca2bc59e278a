-- Each request once, with its status, and the accepted ones as inputs of their models.
requests AS (
    SELECT request_id, received_at, model_id,
        -- DuckDB's parser forgives bare NaN and Infinity and a trailing comma; strict JSON does not.
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, '[\[:,]\s*-?(NaN|Infinity)|,\s*[\]}]') THEN
            CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN body ->> '$.features[*]' END
        END AS texts,
        list_transform(texts, lambda text: try_cast(text AS DOUBLE)) AS features,
        CASE
            WHEN features IS NULL OR len(list_filter(features, lambda x: isfinite(x))) < len(features) THEN 'bad_body'
            WHEN feature_names IS NULL THEN 'no_model'
            WHEN len(features) != len(feature_names) THEN 'wrong_length'
            ELSE 'ok'
        END AS status
    FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN stored_models USING (model_id)
),
inputs AS (SELECT model_id, request_id AS id, features FROM requests WHERE status = 'ok')
