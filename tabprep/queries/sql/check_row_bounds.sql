SELECT run_id, count(*) AS n_rows,
    CASE WHEN n_rows < 1000 THEN 'too_few' WHEN n_rows > 100000 THEN 'too_many' ELSE 'ok' END AS verdict
FROM samples
GROUP BY run_id
