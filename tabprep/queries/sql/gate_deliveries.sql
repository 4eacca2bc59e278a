-- with: files, file_cells, file_profile, file_findings
SELECT feed_id, file_id, status = 'readable' AND missing_columns = [] AS may_proceed,
    if(status = 'readable', coalesce(n_found, 0), 1)::INT AS n_issues
FROM files
LEFT JOIN (
    SELECT file_id, count(DISTINCT kind || if(kind_no > 2, column_name, '')) AS n_found FROM findings GROUP BY 1
) USING (file_id)
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY arrived_at DESC, file_id DESC) = 1
