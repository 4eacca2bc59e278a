-- with: documents
SELECT feed_id, column_name, count(*) AS n_documents, sum(e.n)::BIGINT AS n, any_value(centre) AS mean,
    sqrt(sum((e.n - 1) * coalesce(e.std, 0) ** 2 + e.n * (e.mean - centre) ** 2) / nullif(sum(e.n) - 1, 0)) AS std,
    min(e.min_value) AS min_value, max(e.max_value) AS max_value
FROM (
    SELECT *, sum(n * mean) OVER pool / sum(n) OVER pool AS centre
    FROM entries
    WHERE n >= 1 AND mean IS NOT NULL
    WINDOW pool AS (PARTITION BY feed_id, column_name)
) AS e
GROUP BY feed_id, column_name
