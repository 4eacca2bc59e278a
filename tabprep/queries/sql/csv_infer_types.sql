-- with: files, file_cells, file_profile
SELECT file_id, column_name, field_index, dtype, n_missing, expected_dtype,
    coalesce(dtype != expected_dtype, false) AS mismatch
FROM file_profile
