-- Every data row under the declared schema, with the first reason for which it cannot be loaded.
declared AS (SELECT range AS place, if(range = 20, 'target', 'feature_' || range) AS column_name FROM range(21)),
declared_cells AS (
    SELECT file_id, line_no,
        list(value ORDER BY place) AS numbers,
        arg_min(column_name, place) FILTER (value IS NULL AND NOT is_missing) AS first_junk,
        any_value(try_cast(cell AS DECIMAL(38, 18))) FILTER (place = 20 AND value IS NOT NULL) AS exact_target
    FROM file_cells JOIN declared USING (column_name)
    GROUP BY file_id, line_no
),
headers AS (
    SELECT file_id, names,
        (SELECT arg_min(column_name, place) FROM declared WHERE NOT list_contains(names, column_name)) AS first_absent
    FROM files
),
loaded_rows AS (
    SELECT file_id, line_no, line, numbers,
        CASE WHEN exact_target = trunc(exact_target) THEN try_cast(exact_target AS BIGINT) END AS target,
        CASE
            WHEN first_absent IS NOT NULL THEN ['missing_column', first_absent]
            WHEN len(fields) > len(names) THEN ['too_many_fields', NULL]
            WHEN first_junk IS NOT NULL THEN ['not_a_number', first_junk]
            WHEN numbers[21] IS NOT NULL AND target IS NULL THEN ['bad_target', 'target']
        END AS fault
    FROM data_rows JOIN headers USING (file_id) LEFT JOIN declared_cells USING (file_id, line_no)
)
