-- uses: score_monthly_means, default_months
SELECT DISTINCT 'code_postal' AS filter_name, code_postal AS option_value,
    dense_rank() OVER (ORDER BY code_postal) AS option_no, option_no <= 5 AS is_default
FROM score_monthly_means
UNION ALL
SELECT DISTINCT 'year', year, dense_rank() OVER (ORDER BY year), true
FROM default_months
