-- uses: csv_records
SELECT file_name, line_no,
    nullif(fields[list_position(names, 'id_mutation')], '') AS id_mutation,
    nullif(fields[list_position(names, 'date_mutation')], '') AS date_mutation,
    nullif(fields[list_position(names, 'nature_mutation')], '') AS nature_mutation,
    nullif(fields[list_position(names, 'valeur_fonciere')], '')::DOUBLE AS valeur_fonciere,
    nullif(fields[list_position(names, 'adresse_nom_voie')], '') AS adresse_nom_voie,
    nullif(fields[list_position(names, 'code_postal')], '')::BIGINT AS code_postal,
    nullif(fields[list_position(names, 'type_local')], '') AS type_local,
    nullif(fields[list_position(names, 'surface_reelle_bati')], '')::DOUBLE AS surface_reelle_bati,
    nullif(fields[list_position(names, 'nombre_pieces_principales')], '')::DOUBLE AS nombre_pieces_principales,
    nullif(fields[list_position(names, 'longitude')], '')::DOUBLE AS longitude,
    nullif(fields[list_position(names, 'latitude')], '')::DOUBLE AS latitude
FROM csv_records
WHERE source = 'mutations' AND reason IS NULL
