-- with: files, file_cells, file_profile, file_findings
SELECT file_id, kind, column_name, n_cells,
    (row_number() OVER (PARTITION BY file_id ORDER BY kind_no, column_name))::INT AS issue_no
FROM findings
