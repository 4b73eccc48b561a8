-- uses: filled_candidates
SELECT *
FROM (
    SELECT id_mutation, sold_on AS date_mutation, valeur_fonciere, adresse_nom_voie, code_postal, surface_reelle_bati,
        nombre_pieces_principales, longitude, latitude,
            valeur_fonciere / surface_reelle_bati AS price_per_sqrtm, was_filled
    FROM filled_candidates
)
WHERE COLUMNS(*) IS NOT NULL
