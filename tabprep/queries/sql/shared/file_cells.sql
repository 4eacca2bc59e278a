-- One row per data row and distinct header name.
file_columns AS (
    SELECT *, list_position(names, column_name) - 1 AS field_index
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM files)
),
file_cells AS (
    SELECT file_id, line_no, column_name, fields[field_index + 1] AS cell,
        -- The texts that mean "no value".
        coalesce(cell, '') IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
            'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'
        ) AS is_missing,
        CASE
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END AS value,
        regexp_full_match(cell, ' *[+-]?[0-9]{1,18} *') AS is_integer
    FROM file_columns JOIN data_rows USING (file_id)
)
