-- with: files, file_cells, file_profile
WITH newest AS (
    SELECT * FROM files QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY arrived_at DESC, file_id DESC) = 1
),
earlier AS (SELECT * FROM file_profile WHERE n_rows > 0 AND file_id NOT IN (SELECT file_id FROM newest)),
feeds AS (
    SELECT feed_id, newest.file_id, status, count(DISTINCT earlier.file_id) AS n_earlier
    FROM newest LEFT JOIN earlier USING (feed_id)
    GROUP BY ALL
),
derived AS (
    SELECT feed_id, column_name, count(*) = any_value(n_earlier) AS is_expected, sum(n_missing) = 0 AS is_required,
        arg_max(dtype, list_position(['int64', 'float64', 'object'], dtype)) AS widest,
        min(lowest) AS low, max(highest) AS high
    FROM earlier JOIN feeds USING (feed_id)
    GROUP BY feed_id, column_name
),
compared AS (
    SELECT *
    FROM (SELECT * FROM file_profile WHERE file_id IN (SELECT file_id FROM newest))
    FULL JOIN derived USING (feed_id, column_name)
),
outside AS (
    SELECT feed_id, count(*) AS n_outside
    FROM compared JOIN file_cells USING (file_id, column_name)
    WHERE 'object' NOT IN (dtype, widest) AND (value < low OR value > high)
    GROUP BY feed_id
),
findings AS (
    SELECT feed_id,
        coalesce(list(column_name ORDER BY column_name) FILTER (is_expected AND dtype IS NULL), []) AS missing_columns,
        coalesce(list(column_name ORDER BY column_name) FILTER (is_expected IS NOT TRUE AND dtype IS NOT NULL), [])
            AS extra_columns,
        coalesce(list(column_name ORDER BY column_name) FILTER (dtype != widest), []) AS wrong_dtype,
        coalesce(list(column_name ORDER BY column_name) FILTER (is_required AND n_missing > 0), []) AS required_missing,
        coalesce(any_value(n_outside), 0) AS n_out_of_range
    FROM compared LEFT JOIN outside USING (feed_id)
    WHERE feed_id IN (SELECT feed_id FROM feeds WHERE status = 'readable' AND n_earlier > 0)
    GROUP BY feed_id
)
SELECT feed_id, file_id, n_earlier,
    CASE
        WHEN status != 'readable' THEN 'unreadable'
        WHEN n_earlier = 0 THEN 'no_rules'
        WHEN len(missing_columns) > 0 THEN 'failed'
        ELSE 'passed'
    END AS outcome,
    missing_columns, extra_columns, wrong_dtype, required_missing, n_out_of_range
FROM feeds LEFT JOIN findings USING (feed_id)
