SELECT place.*, geo_cluster,
    (place.longitude - center.longitude) ^ 2 + (place.latitude - center.latitude) ^ 2 AS sq_distance
FROM (SELECT DISTINCT longitude, latitude FROM mutations) AS place
JOIN saved_centers AS center ON NOT isnan(place.longitude + place.latitude)
QUALIFY row_number() OVER (PARTITION BY place.longitude, place.latitude ORDER BY sq_distance, geo_cluster) = 1
