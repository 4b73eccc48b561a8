-- uses: default_months
SELECT *
FROM default_months
WHERE abs_pct_error <= 100
