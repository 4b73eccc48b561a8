-- uses: clean_transactions
SELECT *, if(row_number() OVER by_date <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM clean_transactions
WINDOW by_date AS (
    ORDER BY date_mutation, id_mutation, valeur_fonciere, adresse_nom_voie, code_postal, surface_reelle_bati,
        nombre_pieces_principales, longitude, latitude
)
