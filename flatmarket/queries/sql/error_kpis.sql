-- uses: predicted_test_cells
SELECT model_key,
    count(*) AS n_cells,
    avg(error) AS mean_error,
    avg(error ^ 2) AS mse,
    sqrt(mse) AS rmse,
    avg(abs_error) AS mae,
    min(abs_error) AS min_abs_error,
    median(abs_error) AS median_abs_error,
    quantile_cont(abs_error, 0.9) AS p90_abs_error,
    max(abs_error) AS max_abs_error,
    avg(abs_pct_error) AS mape,
    median(abs_pct_error) AS median_abs_pct_error,
    least(min(actual_price_m2), min(predicted_price_m2)) AS axis_min,
    greatest(max(actual_price_m2), max(predicted_price_m2)) AS axis_max
FROM predicted_test_cells
GROUP BY model_key
