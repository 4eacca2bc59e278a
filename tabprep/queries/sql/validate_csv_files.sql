-- with: files, file_cells, file_profile, file_findings
SELECT file_id, status, status = 'readable' AND missing_columns = [] AS schema_valid, sizes.n_rows, n_cols, n_missing,
    CASE WHEN status = 'readable' THEN coalesce(n_issues, 0)::INT END AS n_issues, drift_score, drift_detected
FROM files
LEFT JOIN (
    SELECT file_id, n_rows, count(*)::INT AS n_cols, sum(n_missing)::BIGINT AS n_missing FROM file_profile GROUP BY 1, 2
) AS sizes USING (file_id)
LEFT JOIN (
    SELECT file_id, count(DISTINCT kind || if(kind_no > 2, column_name, '')) AS n_issues FROM findings GROUP BY 1
) USING (file_id)
LEFT JOIN file_drift USING (file_id)
