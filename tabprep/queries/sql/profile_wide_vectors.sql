SELECT 'feature_' || place AS column_name, count(*) - count(value) AS n_missing, count(value) AS n,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (
    SELECT place, CASE WHEN isfinite(embedding[place + 1]) THEN embedding[place + 1]::DOUBLE END AS value
    FROM (SELECT embedding, unnest(range((SELECT max(len(embedding)) FROM embeddings))) AS place FROM embeddings)
)
GROUP BY place
