SELECT l_orderkey, l_linenumber, count(*) AS n_rows, count(DISTINCT lineitem) AS n_versions,
    n_versions > 1 AS conflicting
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING n_rows > 1
