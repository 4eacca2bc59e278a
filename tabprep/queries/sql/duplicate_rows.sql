-- with: cells, contents
SELECT run_id, count(*) AS n_rows, count(*) - count(DISTINCT content) AS n_duplicates,
    sum(n_missing)::BIGINT AS n_missing
FROM contents
GROUP BY run_id
