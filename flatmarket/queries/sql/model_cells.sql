-- uses: sales_in_context, postal_activity
SELECT *
FROM (
    SELECT split, code_postal, year, month,
        median(price_per_sqrtm) AS price_per_sqrtm,
        median(valeur_fonciere) AS valeur_fonciere,
        median(nombre_pieces_principales) AS nombre_pieces_principales,
        median(surface_reelle_bati) AS surface_reelle_bati,
        median(surface_per_piece) AS surface_per_piece,
        avg(longitude) AS longitude,
        avg(latitude) AS latitude,
        median(days_since_start) AS days_since_start,
        first(geo_cluster ORDER BY cluster_votes DESC, geo_cluster) AS geo_cluster,
        median(dist_center) AS dist_center,
        median(nearest_metro_dist_km) AS nearest_metro_dist_km,
        median(COLUMNS('station_')),
        median(COLUMNS('^metro_count_')),
        median(very_close_to_metro) AS very_close_to_metro,
        median(COLUMNS('^is_')),
        min(date_mutation) AS date_mutation
    FROM (
        SELECT *, count(geo_cluster) OVER (PARTITION BY split, code_postal, year, month, geo_cluster) AS cluster_votes
        FROM sales_in_context
    )
    GROUP BY split, code_postal, year, month
)
JOIN postal_activity USING (split, code_postal, year, month)
