-- uses: complete_sales, price_fence
SELECT * EXCLUDE (was_filled)
FROM complete_sales
WHERE price_per_sqrtm BETWEEN (SELECT lower_bound FROM price_fence) AND (SELECT upper_bound FROM price_fence)
