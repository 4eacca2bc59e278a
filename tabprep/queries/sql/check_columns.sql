-- with: files
SELECT file_id, names IS NOT NULL AS has_header, missing_columns, extra_columns, missing_columns = [] AS is_complete
FROM files
