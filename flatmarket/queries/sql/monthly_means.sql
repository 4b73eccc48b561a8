-- uses: clean_transactions
SELECT code_postal, strftime(date_mutation, '%Y-%m') AS year_month, count(*) AS n_sales,
    avg(price_per_sqrtm) AS price_per_sqrtm,
    avg(nombre_pieces_principales) AS nombre_pieces_principales,
    avg(surface_reelle_bati) AS surface_reelle_bati,
    avg(valeur_fonciere) AS valeur_fonciere,
    avg(longitude) AS longitude,
    avg(latitude) AS latitude
FROM clean_transactions
GROUP BY code_postal, year_month
