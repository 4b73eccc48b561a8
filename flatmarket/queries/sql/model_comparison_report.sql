-- uses: score_saved_models, model_registry
WITH fits AS (
    SELECT model_key, split,
        if(
            count(DISTINCT actual_price_m2) > 1, 1 - sum(error ^ 2) / regr_sxx(actual_price_m2, actual_price_m2), NULL
        ) AS r2,
        avg(abs_error) AS mae,
        sqrt(avg(error ^ 2)) AS rmse,
        avg(abs_pct_error) AS mape,
        median(abs_error) AS median_error
    FROM score_saved_models
    WHERE predicted_price_m2 IS NOT NULL
    GROUP BY model_key, split
)
SELECT model_key, model_name, n_features, n_train, n_test,
    train.r2 AS train_r2, train.mae AS train_mae, train.rmse AS train_rmse,
    test.r2 AS test_r2, test.mae AS test_mae, test.rmse AS test_rmse,
    test.mape AS test_mape, test.median_error AS test_median_error
FROM (
    SELECT model_key, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM score_saved_models
    GROUP BY model_key
)
JOIN model_registry USING (model_key)
LEFT JOIN (FROM fits WHERE split = 'train') AS train USING (model_key)
LEFT JOIN (FROM fits WHERE split = 'test') AS test USING (model_key)
