-- uses: cell_leaves, score_saved_models
SELECT split, code_postal, year, month, actual_price_m2,
    avg(coalesce(refitted, leaf_value)) AS predicted_price_m2,
    count(refitted) AS n_refitted_trees
FROM (
    SELECT *,
        median(if(split = 'train' AND node_id IS NOT NULL, actual_price_m2, NULL))
            OVER (PARTITION BY node_id) AS refitted
    FROM score_saved_models
    LEFT JOIN cell_leaves USING (model_key, split, code_postal, year, month)
    WHERE model_key = 'forest'
)
GROUP BY ALL
