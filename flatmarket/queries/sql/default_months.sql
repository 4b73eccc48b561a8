-- uses: score_monthly_means
SELECT *
FROM score_monthly_means
QUALIFY dense_rank() OVER (ORDER BY code_postal) <= 5
