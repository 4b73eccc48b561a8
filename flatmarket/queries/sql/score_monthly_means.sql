-- uses: monthly_model_scores
SELECT code_postal, year_month, year, month, actual_price_m2, predicted_price_m2, error, abs_error,
    round_even(100 * pct_error, 0) / 100 AS pct_error,
    round_even(100 * abs_pct_error, 0) / 100 AS abs_pct_error
FROM monthly_model_scores
WHERE kind = 'month'
