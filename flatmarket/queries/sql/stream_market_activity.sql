-- uses: filled_candidates
SELECT code_postal, year(sold_on)::INTEGER AS year, month(sold_on)::INTEGER AS month,
    count(*) AS transaction_count,
    min(sold_on) AS first_date,
    (sum(transaction_count) OVER (PARTITION BY code_postal))::BIGINT AS postal_total,
    transaction_count / postal_total AS market_activity_ratio
FROM filled_candidates
WHERE code_postal IS NOT NULL AND sold_on IS NOT NULL
GROUP BY 1, 2, 3
