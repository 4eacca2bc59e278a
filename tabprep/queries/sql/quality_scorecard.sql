-- with: files, file_cells, file_profile, file_findings
SELECT feed_id, count(*) AS n_files, count(*) FILTER (status != 'readable') AS n_unreadable,
    count(*) FILTER (incomplete) AS n_incomplete, count(*) FILTER (out_of_range) AS n_out_of_range,
    count(*) FILTER (drifted) AS n_drifted,
    count(*) FILTER (status = 'readable' AND NOT (incomplete OR out_of_range OR drifted)) AS n_clean
FROM (
    SELECT feed_id, status,
        file_id IN (SELECT file_id FROM findings WHERE kind = 'missing_column') AS incomplete,
        file_id IN (SELECT file_id FROM findings WHERE kind IN ('below_min', 'above_max')) AS out_of_range,
        file_id IN (SELECT file_id FROM file_drift WHERE drift_detected) AS drifted
    FROM files
)
GROUP BY feed_id
