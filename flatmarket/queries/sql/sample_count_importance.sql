-- uses: model_registry
SELECT *, feature_rank <= 20 AS in_top_20
FROM (
    SELECT model_key, feature_name, round_even(1e6 * avg(share), 0) / 1e6 AS importance,
        (row_number() OVER (PARTITION BY model_key ORDER BY importance DESC, feature_name))::INTEGER AS feature_rank
    FROM (
        SELECT model_key, feature.feature_name, coalesce(
            sum(n_samples) FILTER (node_type != 'leaf' AND node.feature_name = feature.feature_name)
                / nullif(sum(n_samples) FILTER (node_type != 'leaf'), 0),
            0
        ) AS share
        FROM saved_features AS feature
        JOIN saved_nodes AS node USING (model_key)
        JOIN model_registry USING (model_key)
        WHERE available
        GROUP BY model_key, feature.feature_name, tree_no
    )
    GROUP BY model_key, feature_name
)
