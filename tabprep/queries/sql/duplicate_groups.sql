-- with: cells, contents
SELECT min(sample_id) AS first_sample_id, count(*) AS n_copies, count(DISTINCT run_id) AS n_runs,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM contents
GROUP BY content
HAVING count(*) > 1
