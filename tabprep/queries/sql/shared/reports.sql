-- Every saved report; its JSON is null unless it is a complete object with a boolean verdict.
reports AS (
    SELECT feed_id, result_id, saved_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.schema_valid') = 'BOOLEAN' THEN body::JSON END END
            AS report,
        (report ->> '$.schema_valid')::BOOLEAN AS schema_valid,
        CASE WHEN json_type(report, '$.issues') = 'ARRAY' THEN report ->> '$.issues[*]' END AS issues
    FROM saved_results
)
