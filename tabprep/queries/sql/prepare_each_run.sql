SELECT * EXCLUDE (smallest, planned),
    CASE
        WHEN n_labelled = 0 THEN 'no_labels'
        WHEN smallest = 1 THEN 'rare_class'
        WHEN planned < n_classes OR n_labelled - planned < n_classes THEN 'too_small'
        ELSE 'prepared'
    END AS status,
    CASE WHEN status = 'prepared' THEN n_labelled - planned END AS n_train,
    CASE WHEN status = 'prepared' THEN planned END AS n_test
FROM (
    SELECT run_id, count(*) AS n_rows, count(target) AS n_labelled, count(DISTINCT target)::INT AS n_classes,
        min(class_size) FILTER (target IS NOT NULL) AS smallest, (n_labelled + 4) // 5 AS planned
    FROM (SELECT run_id, target, count(*) OVER (PARTITION BY run_id, target) AS class_size FROM samples)
    GROUP BY run_id
)
