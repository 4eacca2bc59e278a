SELECT run_id, coalesce(sum(size) FILTER (target IS NULL), 0)::BIGINT AS n_unlabelled, count(target)::INT AS n_classes,
    coalesce(list(target ORDER BY target) FILTER (target IS NOT NULL), []) AS classes,
    coalesce(list(size ORDER BY target) FILTER (target IS NOT NULL), []) AS class_counts,
    list_min(class_counts) / list_max(class_counts) AS ratio,
    CASE
        WHEN ratio < 0.1 THEN 'highly imbalanced'
        WHEN ratio < 0.5 THEN 'moderately imbalanced'
        WHEN ratio <= 1 THEN 'reasonably balanced'
    END AS verdict
FROM (SELECT run_id, target, count(*) AS size FROM samples GROUP BY 1, 2)
GROUP BY run_id
