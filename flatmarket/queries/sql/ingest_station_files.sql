-- uses: csv_records
SELECT file_name, line_no,
    nullif(fields[list_position(names, 'ID Line')], '') AS id_line,
    nullif(fields[list_position(names, 'Libelle Line')], '') AS libelle_line,
    nullif(fields[list_position(names, 'Libelle station')], '') AS libelle_station,
    nullif(fields[list_position(names, 'Commune nom')], '') AS commune_nom,
    nullif(fields[list_position(names, 'Commune code Insee')], '')::BIGINT AS commune_code_insee,
    nullif(fields[list_position(names, 'Longitude')], '')::DOUBLE AS longitude,
    nullif(fields[list_position(names, 'Latitude')], '')::DOUBLE AS latitude
FROM csv_records
WHERE source = 'stations' AND reason IS NULL
