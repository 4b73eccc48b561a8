SELECT model_key, model_name, cell_kind, n_features > 0 AND n_trees > 0 AS available, n_features, n_trees, n_nodes
FROM (
    SELECT *,
        (SELECT count(*) FROM saved_features WHERE model_key = model.model_key) AS n_features,
        (SELECT count(*) FROM saved_nodes WHERE model_key = model.model_key AND node_depth = 0) AS n_trees,
        (SELECT count(*) FROM saved_nodes WHERE model_key = model.model_key) AS n_nodes
    FROM saved_models AS model
)
