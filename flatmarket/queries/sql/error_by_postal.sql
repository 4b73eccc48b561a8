-- uses: predicted_test_cells
SELECT model_key, code_postal,
    count(*) AS n_cells,
    avg(actual_price_m2) AS mean_actual,
    avg(predicted_price_m2) AS mean_predicted,
    avg(error) AS mean_error,
    avg(abs_error) AS mean_abs_error,
    avg(abs_pct_error) AS mean_abs_pct_error
FROM predicted_test_cells
GROUP BY model_key, code_postal
