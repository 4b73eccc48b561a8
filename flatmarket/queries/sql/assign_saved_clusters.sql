-- uses: nearest_centers
SELECT id_mutation, longitude, latitude, geo_cluster, sq_distance
FROM mutations
LEFT JOIN nearest_centers USING (longitude, latitude)
