-- with: reports
SELECT feed_id, count(*) AS n_reports, count(*) - count(report) AS n_unreadable,
    count(*) FILTER (NOT schema_valid) AS n_failed, coalesce(sum(len(issues)), 0)::BIGINT AS n_issues,
    count(*) FILTER ((report ->> '$.drift_analysis.drift_detected') = 'true') AS n_drifted,
    avg(nullif((report ->> '$.drift_analysis.drift_score')::DOUBLE, 'nan')) AS mean_drift_score,
    length(list_max(string_split(string_agg(if(schema_valid, ' ', 'x'), '' ORDER BY saved_at, result_id), ' ')))
        AS longest_stop
FROM reports
GROUP BY feed_id
