-- uses: latest_records
SELECT id_mutation, date_mutation, nature_mutation, valeur_fonciere, adresse_nom_voie, code_postal, type_local,
    surface_reelle_bati, nombre_pieces_principales, longitude, latitude, source
FROM (
    SELECT *, 'feed' AS source FROM latest_records
    UNION ALL BY NAME
    SELECT *, 'register' AS source FROM mutations ANTI JOIN mutation_feed USING (id_mutation)
)
