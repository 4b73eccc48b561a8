-- uses: described_sales
SELECT id_mutation, longitude, latitude, nearest_metro_dist_km, nearest_metro_station, nearest_metro_line,
    very_close_to_metro
FROM described_sales
