-- The readable statistics documents, and the entries of their numeric_stats.
statistics_documents AS (
    SELECT baseline_id, feed_id, saved_at, from_json(body, '{
        "n_rows": "BIGINT", "missing_values": "MAP(VARCHAR, BIGINT)", "data_types": "MAP(VARCHAR, VARCHAR)",
        "numeric_stats": "MAP(VARCHAR, MAP(VARCHAR, DOUBLE))"
    }') AS document
    FROM saved_baselines
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
entries AS (
    SELECT baseline_id, feed_id, key AS column_name, nullif(value['count'], 'nan')::BIGINT AS n,
        nullif(value['mean'], 'nan') AS mean, nullif(value['std'], 'nan') AS std,
        nullif(value['min'], 'nan') AS min_value, nullif(value['25%'], 'nan') AS p25,
        nullif(value['50%'], 'nan') AS p50, nullif(value['75%'], 'nan') AS p75,
        nullif(value['max'], 'nan') AS max_value
    FROM (SELECT *, unnest(map_entries(document.numeric_stats), max_depth := 2) FROM statistics_documents)
)
