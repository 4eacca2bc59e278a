-- The data rows of the listed files, and each file's header and status.
text_lines AS (
    SELECT *, string_split(line, ',') AS fields, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM (SELECT DISTINCT * FROM csv_lines WHERE replace(line, ' ', '') != '')
    WHERE file_id IN (SELECT file_id FROM csv_files)
),
data_rows AS (SELECT * FROM text_lines WHERE place > 1),
files AS (
    SELECT file_id, feed_id, arrived_at, header.fields AS names, coalesce(n_rows, 0) AS n_rows,
        CASE WHEN names IS NULL THEN 'empty' WHEN widest > len(names) THEN 'malformed' ELSE 'readable' END AS status,
        list_sort(list_filter(expected, lambda name: NOT list_contains(coalesce(names, []), name))) AS missing_columns,
        list_sort(list_filter(list_distinct(coalesce(names, [])), lambda name: NOT list_contains(expected, name)))
            AS extra_columns
    FROM (
        SELECT *, (SELECT coalesce(list(column_name), []) FROM column_rules WHERE expected) AS expected FROM csv_files
    )
    LEFT JOIN (SELECT * FROM text_lines WHERE place = 1) AS header USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS n_rows, max(len(fields)) AS widest FROM data_rows GROUP BY 1) USING (file_id)
)
