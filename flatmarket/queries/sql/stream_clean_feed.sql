-- uses: filled_candidates, price_fence
SELECT *
FROM (
    SELECT record_id, id_mutation,
        if(regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(date_mutation AS DATE), NULL)
            AS date_mutation,
        price AS valeur_fonciere, adresse_nom_voie, code_postal, surface_reelle_bati,
        if(nombre_pieces_principales = 0, 1, nullif(nombre_pieces_principales, 'NaN')) AS nombre_pieces_principales,
        nullif(longitude, 'NaN') AS longitude,
        nullif(latitude, 'NaN') AS latitude,
        price / surface_reelle_bati AS price_per_sqrtm
    FROM (
        SELECT DISTINCT *, coalesce(nullif(valeur_fonciere, 'NaN'), postal_median) AS price
        FROM mutation_feed
        LEFT JOIN (SELECT DISTINCT code_postal, postal_median FROM filled_candidates) USING (code_postal)
    )
    WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND nullif(surface_reelle_bati, 'NaN') > 9
)
WHERE COLUMNS(*) IS NOT NULL
    AND price_per_sqrtm BETWEEN (SELECT lower_bound FROM price_fence) AND (SELECT upper_bound FROM price_fence)
