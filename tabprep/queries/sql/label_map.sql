SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS code, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS share
FROM labelled_vectors
WHERE label IS NOT NULL
GROUP BY label
