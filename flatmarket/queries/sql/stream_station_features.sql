-- uses: metro_access
SELECT record_id, id_mutation, nearest_metro_dist_km, nearest_metro_station, nearest_metro_line,
    coalesce(COLUMNS('^very_close_|^metro_count_'), if(isfinite(longitude + latitude), 0, NULL))
FROM (SELECT DISTINCT * FROM mutation_feed)
LEFT JOIN metro_access USING (longitude, latitude)
