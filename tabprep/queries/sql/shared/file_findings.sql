-- What each readable file does against the rules, and its drift from the file before.
findings AS (
    SELECT file_id, 1 AS kind_no, 'missing_column' AS kind, unnest(missing_columns) AS column_name,
        NULL::BIGINT AS n_cells
    FROM files WHERE status = 'readable'
    UNION ALL SELECT file_id, 2, 'extra_column', unnest(extra_columns), NULL FROM files WHERE status = 'readable'
    UNION ALL SELECT file_id, 3, 'wrong_dtype', column_name, NULL FROM file_profile WHERE dtype != expected_dtype
    UNION ALL SELECT file_id, 4, 'required_missing', column_name, n_missing
    FROM file_profile WHERE required AND n_missing > 0
    UNION ALL SELECT file_id, 5, 'below_min', column_name, n_below FROM file_profile WHERE n_below > 0
    UNION ALL SELECT file_id, 6, 'above_max', column_name, n_above FROM file_profile WHERE n_above > 0
),
file_drift AS (
    SELECT file_id, coalesce(avg(score), 0) AS drift_score, coalesce(bool_or(score > 0.1), false) AS drift_detected
    FROM (
        SELECT pair.file_id,
            CASE WHEN new.mean IS NULL THEN NULL WHEN old.mean = 0 THEN 0 ELSE abs(new.mean - old.mean) / old.mean END
                AS score
        FROM file_pairs AS pair
        JOIN file_profile AS new ON new.file_id = pair.file_id
        LEFT JOIN file_profile AS old ON old.file_id = pair.previous_file_id AND old.column_name = new.column_name
    )
    GROUP BY file_id
)
