-- One row per sample and data column, with null for a missing value.
cells AS (
    SELECT sample_id, run_id, class, column_name, CASE WHEN isfinite(value) THEN value + 0 END AS value
    FROM (SELECT * REPLACE (target::DOUBLE AS target), target AS class FROM samples)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(feature_\d+|target)$')))
)
