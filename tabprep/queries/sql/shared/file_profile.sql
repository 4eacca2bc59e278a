-- Dtype and statistics of each column of each readable file.
file_profile AS (
    SELECT file_id, feed_id, arrived_at, n_rows, column_name, field_index, rule.expected_dtype, rule.required,
        count(*) FILTER (is_missing) AS n_missing,
        count(value) AS n,
        CASE
            WHEN n_rows = 0 OR n + n_missing < n_rows THEN 'object'
            WHEN count(*) FILTER (is_integer) = n_rows THEN 'int64'
            ELSE 'float64'
        END AS dtype,
        CASE WHEN dtype != 'object' THEN avg(value) END AS mean,
        stddev_samp(value) AS std, min(value) AS lowest, max(value) AS highest,
        CASE WHEN dtype != 'object' THEN count(*) FILTER (value < rule.min_value) END AS n_below,
        CASE WHEN dtype != 'object' THEN count(*) FILTER (value > rule.max_value) END AS n_above
    FROM file_columns
    LEFT JOIN file_cells USING (file_id, column_name)
    LEFT JOIN column_rules AS rule USING (column_name)
    WHERE status = 'readable'
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
),
file_pairs AS (
    SELECT file_id, feed_id, lag(file_id) OVER (PARTITION BY feed_id ORDER BY arrived_at, file_id) AS previous_file_id
    FROM files
    WHERE status = 'readable'
    QUALIFY previous_file_id IS NOT NULL
)
