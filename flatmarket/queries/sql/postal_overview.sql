-- uses: clean_transactions, clean_stations
SELECT code_postal,
    count(id_mutation) AS n_sales,
    count(*) - n_sales AS n_station_rows,
    avg(price_per_sqrtm) AS mean_price_m2,
    min(date_mutation) AS first_date,
    max(date_mutation) AS last_date
FROM (FROM clean_transactions UNION ALL BY NAME FROM clean_stations)
WHERE code_postal IS NOT NULL
GROUP BY code_postal
