-- uses: complete_sales, price_fence
SELECT sale.* EXCLUDE (was_filled),
    if(price_per_sqrtm < lower_bound, 'low', 'high') AS side,
    if(side = 'low', lower_bound, upper_bound) AS bound,
    was_filled
FROM complete_sales AS sale
JOIN price_fence ON price_per_sqrtm NOT BETWEEN lower_bound AND upper_bound
