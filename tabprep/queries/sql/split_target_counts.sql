WITH shares AS (
    SELECT target, count(*) AS size, sum(count(*)) OVER () AS n, n - (n + 4) // 5 AS places,
        size * places // n AS whole, size * places % n AS remainder
    FROM samples
    WHERE target >= 0
    GROUP BY target
    HAVING size > 1
),
quotas AS (
    SELECT *, whole + (row_number() OVER (ORDER BY remainder DESC, target) <= places - sum(whole) OVER ())::INT AS train
    FROM shares
),
sizes AS (SELECT target, unnest(['train', 'test']) AS split, unnest([train, size - train]) AS n_rows FROM quotas)
SELECT split, target, coalesce(n_rows, 0)::BIGINT AS n_rows
FROM (SELECT split, unnest(range(max(target) + 1)) AS target FROM sizes WHERE n_rows > 0 GROUP BY split)
LEFT JOIN sizes USING (split, target)
