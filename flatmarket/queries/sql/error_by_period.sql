-- uses: score_monthly_means
SELECT year_month,
    (row_number() OVER (ORDER BY year_month))::INTEGER AS period_no,
    count(*) AS n_cells,
    avg(actual_price_m2) AS mean_actual,
    avg(predicted_price_m2) AS mean_predicted,
    avg(error) AS mean_error,
    avg(abs_error) AS mean_abs_error,
    avg(abs_pct_error) AS mean_abs_pct_error
FROM score_monthly_means
WHERE predicted_price_m2 IS NOT NULL
GROUP BY year_month
