-- uses: cell_values, model_registry
SELECT model_key, split, code_postal, year, month, feature_name, feature_no,
    (coalesce(value, fill_value) - center_value) / if(scale_value = 0, 1, scale_value) AS input_value
FROM saved_features
JOIN model_registry USING (model_key)
JOIN model_cells ON available AND cell_kind = 'median'
LEFT JOIN cell_values USING (split, code_postal, year, month, feature_name)
