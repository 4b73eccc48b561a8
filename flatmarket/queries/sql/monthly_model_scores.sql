-- uses: monthly_means, clean_transactions, stream_clean_feed, model_registry
-- The monthly model applied to three kinds of rows: monthly means, clean sales and clean feed records.
WITH RECURSIVE offers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *,
        year(date_mutation)::INTEGER AS year, month(date_mutation)::INTEGER AS month
    FROM (
        SELECT 'month' AS kind, *, (year_month || '-01')::DATE AS date_mutation FROM monthly_means
        UNION ALL BY NAME SELECT 'sale' AS kind, * FROM clean_transactions
        UNION ALL BY NAME SELECT 'record' AS kind, * FROM stream_clean_feed
    )
    JOIN model_registry ON model_key = 'monthly_forest' AND available
), walk AS (
    SELECT row_no, node_id FROM offers JOIN saved_nodes USING (model_key) WHERE node_depth = 0
    UNION ALL
    SELECT row_no, if(
        (coalesce(
            CASE feature_name
                WHEN 'code_postal' THEN code_postal
                WHEN 'year' THEN year
                WHEN 'month' THEN month
                WHEN 'nombre_pieces_principales' THEN nombre_pieces_principales
                WHEN 'surface_reelle_bati' THEN surface_reelle_bati
                WHEN 'longitude' THEN longitude
                WHEN 'latitude' THEN latitude
            END,
            fill_value
        ) - center_value) / if(scale_value = 0, 1, scale_value) <= threshold,
        left_id,
        right_id
    )
    FROM walk
    JOIN offers USING (row_no)
    JOIN saved_nodes USING (model_key, node_id)
    LEFT JOIN saved_features USING (model_key, feature_name)
    WHERE node_type != 'leaf'
)
SELECT offers.*,
    price_per_sqrtm AS actual_price_m2,
    base_value + if(combine_rule = 'sum', total, mean) AS predicted_price_m2,
    predicted_price_m2 - actual_price_m2 AS error,
    abs(error) AS abs_error,
    100 * error / nullif(actual_price_m2, 0) AS pct_error,
    abs(pct_error) AS abs_pct_error
FROM offers
JOIN saved_models USING (model_key)
LEFT JOIN (
    SELECT row_no, sum(leaf_value) AS total, avg(leaf_value) AS mean
    FROM walk
    JOIN saved_nodes USING (node_id)
    WHERE node_type = 'leaf'
    GROUP BY row_no
) USING (row_no)
