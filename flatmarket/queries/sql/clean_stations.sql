SELECT libelle_line, libelle_station, commune_code_insee - commune_code_insee // 100 % 10 * 100 AS code_postal,
    longitude, latitude
FROM metro_stations
WHERE starts_with(commune_nom, 'Paris')
