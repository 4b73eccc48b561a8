-- uses: cell_leaves, model_cells, model_registry
SELECT model_key, split, code_postal, year, month, strftime(date_mutation, '%Y-%m') AS year_month,
    price_per_sqrtm AS actual_price_m2,
    base_value + if(combine_rule = 'sum', total, mean) AS predicted_price_m2,
    predicted_price_m2 - actual_price_m2 AS error,
    abs(error) AS abs_error,
    100 * error / nullif(actual_price_m2, 0) AS pct_error,
    abs(pct_error) AS abs_pct_error
FROM saved_models
JOIN model_registry USING (model_key, cell_kind)
JOIN model_cells ON available AND cell_kind = 'median'
LEFT JOIN (
    SELECT model_key, split, code_postal, year, month, sum(leaf_value) AS total, avg(leaf_value) AS mean
    FROM cell_leaves
    GROUP BY ALL
) USING (model_key, split, code_postal, year, month)
