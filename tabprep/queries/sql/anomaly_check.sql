-- with: cells
SELECT run_id, max(size) AS n_rows, sum(gaps)::BIGINT AS n_missing, sum(outliers)::BIGINT AS n_outlying,
    coalesce(list(column_name ORDER BY column_name) FILTER (is_stuck), []) AS stuck_columns,
    first(column_name ORDER BY anomalous DESC, try_cast(column_name[9:] AS INT)) FILTER (anomalous > 0) AS worst_column,
    max(anomalous / size) AS anomaly_rate, anomaly_rate > 0.05 AS is_anomalous
FROM (
    SELECT run_id, column_name, count(*) AS size, count(*) - count(value) AS gaps,
        count(*) FILTER (value < q[1] - 3 * (q[2] - q[1]) OR value > q[2] + 3 * (q[2] - q[1])) AS outliers,
        count(value) >= 20 AND min(value) = max(value) AND bool_or(q[1] < q[2]) AS is_stuck,
        CASE WHEN is_stuck THEN size ELSE gaps + outliers END AS anomalous
    FROM cells
    JOIN (SELECT column_name, quantile_cont(value, [0.25, 0.75]) AS q FROM cells GROUP BY 1) USING (column_name)
    GROUP BY run_id, column_name
)
GROUP BY run_id
