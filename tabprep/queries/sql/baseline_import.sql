-- with: documents
SELECT baseline_id, column_name, feed_id, document.n_rows, document.missing_values[column_name] AS n_missing,
    document.data_types[column_name] AS dtype, n, mean, std, min_value, p25, p50, p75, max_value
FROM (
    SELECT *, unnest(list_distinct(list_concat(
        map_keys(document.missing_values), map_keys(document.data_types), map_keys(document.numeric_stats)
    ))) AS column_name
    FROM statistics_documents
)
LEFT JOIN entries USING (baseline_id, feed_id, column_name)
