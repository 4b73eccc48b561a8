-- uses: monthly_model_scores
SELECT id_mutation, date_mutation, code_postal,
    actual_price_m2, predicted_price_m2, error, abs_error, pct_error, abs_pct_error
FROM monthly_model_scores
WHERE kind = 'sale'
