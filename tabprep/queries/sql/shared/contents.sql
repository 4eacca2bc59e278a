-- Each sample's data columns as one comparable value.
contents AS (
    SELECT sample_id, run_id, list(value ORDER BY column_name) AS content, count(*) - count(value) AS n_missing
    FROM cells
    GROUP BY sample_id, run_id
)
