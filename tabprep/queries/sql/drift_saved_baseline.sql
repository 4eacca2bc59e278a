-- with: files, file_cells, file_profile, documents
SELECT file_id, column_name, baseline_id, p.mean, e.mean AS baseline_mean,
    CASE WHEN p.mean IS NULL THEN NULL WHEN e.mean = 0 THEN 0 ELSE abs(p.mean - e.mean) / e.mean END AS score,
    CASE
        WHEN baseline_id IS NULL THEN 'no_baseline'
        WHEN baseline_id NOT IN (SELECT baseline_id FROM statistics_documents) THEN 'unreadable_baseline'
        WHEN e.mean IS NULL THEN 'no_reference'
        WHEN p.mean IS NULL THEN 'no_values'
        WHEN score > 0.1 THEN 'drifted'
        ELSE 'stable'
    END AS status
FROM file_profile AS p
LEFT JOIN (
    SELECT file_id, first(baseline_id ORDER BY saved_at DESC, baseline_id DESC) AS baseline_id
    FROM csv_files JOIN saved_baselines USING (feed_id)
    WHERE saved_at <= arrived_at
    GROUP BY file_id
) USING (file_id)
LEFT JOIN entries AS e USING (baseline_id, column_name)
WHERE dtype != 'object'
