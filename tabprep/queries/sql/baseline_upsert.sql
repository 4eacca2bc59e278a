-- with: files, file_cells, file_profile, documents
SELECT feed_id, column_name, origin, as_of, n, mean, std
FROM (
    SELECT * FROM (
        SELECT feed_id, 'saved' AS origin, saved_at AS as_of, baseline_id AS id FROM statistics_documents
        UNION ALL SELECT feed_id, 'file', arrived_at, file_id FROM files WHERE status = 'readable'
    )
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY as_of DESC, origin = 'file', id DESC) = 1
)
JOIN (
    SELECT 'saved' AS origin, baseline_id AS id, column_name, n, mean, std FROM entries
    UNION ALL SELECT 'file', file_id, column_name, n, mean, std FROM file_profile WHERE dtype != 'object'
) USING (origin, id)
