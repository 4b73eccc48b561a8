SELECT * EXCLUDE (own_price),
    coalesce(own_price, postal_median) AS valeur_fonciere,
    own_price IS NULL AND postal_median IS NOT NULL AS was_filled
FROM (
    SELECT id_mutation, date_mutation, nature_mutation, type_local, adresse_nom_voie, code_postal, surface_reelle_bati,
        if(nombre_pieces_principales = 0, 1, nullif(nombre_pieces_principales, 'NaN')) AS nombre_pieces_principales,
        nullif(longitude, 'NaN') AS longitude,
        nullif(latitude, 'NaN') AS latitude,
        nullif(valeur_fonciere, 'NaN') AS own_price,
        if(code_postal IS NULL, NULL, median(own_price) OVER (PARTITION BY code_postal)) AS postal_median,
        if(regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(date_mutation AS DATE), NULL)
            AS sold_on
    FROM mutations
    WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND nullif(surface_reelle_bati, 'NaN') > 9
)
