-- What the stored models answer for their inputs.
scaled AS MATERIALIZED (
    SELECT model_id, id, list_transform(features, lambda x, i: (x - scaler_mean[i]) / scaler_scale[i]) AS z
    FROM inputs JOIN stored_models USING (model_id)
),
walk AS (
    SELECT model_id, id, tree_no, node_no FROM scaled JOIN tree_nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT model_id, id, tree_no, if(z[feature_index + 1] <= threshold, left_node, right_node)
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN scaled USING (model_id, id)
    WHERE left_node >= 0
),
class_shares AS (
    SELECT model_id, id, place, avg(share) AS share
    FROM (
        SELECT model_id, id, unnest(class_shares) AS share, generate_subscripts(class_shares, 1) AS place
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no)
        WHERE left_node < 0
    )
    GROUP BY model_id, id, place
    UNION ALL
    SELECT model_id, id, place, odds / sum(odds) OVER (PARTITION BY model_id, id)
    FROM (
        SELECT *, exp(logit - max(logit) OVER (PARTITION BY model_id, id)) AS odds
        FROM (
            SELECT model_id, id, generate_subscripts(intercepts, 1) AS place,
                unnest(intercepts) + list_dot_product(unnest(weights), z) AS logit
            FROM scaled JOIN stored_models USING (model_id)
        )
    )
),
answers AS (
    SELECT model_id, id, algorithm, list(share ORDER BY place) AS probability, max(share) AS confidence,
        first(classes[place] ORDER BY share DESC, place) AS prediction
    FROM class_shares JOIN stored_models USING (model_id)
    GROUP BY model_id, id, algorithm
)
