-- uses: stop_distances
SELECT longitude, latitude,
    (row_number() OVER (PARTITION BY longitude, latitude ORDER BY dist_km, libelle_station, libelle_line))::INTEGER
        AS neighbor_rank,
    libelle_station, libelle_line, dist_km
FROM stop_distances
SEMI JOIN mutations USING (longitude, latitude)
QUALIFY neighbor_rank <= 3
