-- with: files, file_cells, loaded_rows
SELECT file_id, line_no, fault[1] AS reason, fault[2] AS column_name, line FROM loaded_rows WHERE fault IS NOT NULL
