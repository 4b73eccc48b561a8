-- uses: score_saved_models
SELECT *
FROM score_saved_models
WHERE split = 'test' AND predicted_price_m2 IS NOT NULL
