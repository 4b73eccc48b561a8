-- uses: complete_sales
SELECT *,
    (SELECT count(*) FROM complete_sales WHERE price_per_sqrtm < lower_bound) AS n_below,
    (SELECT count(*) FROM complete_sales WHERE price_per_sqrtm > upper_bound) AS n_above,
    (SELECT count(*) FROM complete_sales WHERE price_per_sqrtm BETWEEN lower_bound AND upper_bound) AS n_kept
FROM (
    SELECT count(*) AS n_rows,
        quantile_cont(price_per_sqrtm, 0.25) AS q1,
        quantile_cont(price_per_sqrtm, 0.5) AS median_value,
        quantile_cont(price_per_sqrtm, 0.75) AS q3,
        quantile_cont(price_per_sqrtm, 0.9) AS p90,
        q1 - 1.5 * (q3 - q1) AS lower_bound,
        q3 + 1.0 * (q3 - q1) AS upper_bound
    FROM complete_sales
)
