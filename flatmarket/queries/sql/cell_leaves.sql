-- uses: saved_model_inputs
WITH RECURSIVE walk AS (
    SELECT cell.*, node_id
    FROM (SELECT DISTINCT model_key, split, code_postal, year, month FROM saved_model_inputs) AS cell
    JOIN saved_nodes USING (model_key)
    WHERE node_depth = 0
    UNION ALL
    SELECT model_key, split, code_postal, year, month, if(input_value <= threshold, left_id, right_id)
    FROM walk
    JOIN saved_nodes USING (model_key, node_id)
    LEFT JOIN saved_model_inputs USING (model_key, split, code_postal, year, month, feature_name)
    WHERE node_type != 'leaf'
)
SELECT walk.*, leaf_value
FROM walk
JOIN saved_nodes USING (model_key, node_id)
WHERE node_type = 'leaf'
