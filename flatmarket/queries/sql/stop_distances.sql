-- uses: clean_stations
-- Every known position paired with every stop.
SELECT place.longitude, place.latitude, libelle_station, libelle_line,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(stop.latitude - place.latitude) / 2) ^ 2
        + cos(radians(place.latitude)) * cos(radians(stop.latitude))
            * sin(radians(stop.longitude - place.longitude) / 2) ^ 2
    ))) AS dist_km
FROM (SELECT longitude, latitude FROM mutations UNION SELECT longitude, latitude FROM mutation_feed) AS place
JOIN clean_stations AS stop ON isfinite(place.longitude + place.latitude) AND isfinite(stop.longitude + stop.latitude)
