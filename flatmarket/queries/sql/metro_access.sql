-- uses: stop_distances
SELECT longitude, latitude,
    nearest.dist_km AS nearest_metro_dist_km,
    nearest.libelle_station AS nearest_metro_station,
    nearest.libelle_line AS nearest_metro_line,
    (nearest.dist_km < 0.1)::INTEGER AS very_close_to_metro,
    metro_count_300m, metro_count_500m
FROM (
    SELECT longitude, latitude,
        min(struct_pack(dist_km, libelle_station, libelle_line)) AS nearest,
        count(*) FILTER (dist_km <= 0.3) AS metro_count_300m,
        count(*) FILTER (dist_km <= 0.5) AS metro_count_500m
    FROM stop_distances
    GROUP BY longitude, latitude
)
