-- with: files, file_cells, file_profile
SELECT file_id, column_name, feed_id, previous_file_id,
    CASE WHEN old_dtype IS NULL THEN 'added' WHEN new_dtype IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
    old_dtype, new_dtype
FROM (SELECT pair.*, column_name, dtype AS new_dtype FROM file_pairs AS pair JOIN file_profile USING (file_id))
FULL JOIN (
    SELECT pair.*, column_name, dtype AS old_dtype
    FROM file_pairs AS pair JOIN file_profile AS old ON old.file_id = pair.previous_file_id
) USING (file_id, feed_id, previous_file_id, column_name)
WHERE old_dtype IS DISTINCT FROM new_dtype
