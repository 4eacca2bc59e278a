-- with: reports
SELECT feed_id, result_id,
    CASE WHEN schema_valid THEN 'passed' WHEN NOT schema_valid THEN 'failed' ELSE 'unreadable' END AS outcome,
    outcome = 'passed' AS may_proceed, issues
FROM reports
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY saved_at DESC, result_id DESC) = 1
