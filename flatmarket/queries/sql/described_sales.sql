-- uses: dated_sales, metro_access, nearest_centers
SELECT sale.*, nearest_metro_dist_km, nearest_metro_station, nearest_metro_line,
    coalesce(very_close_to_metro, 0) AS very_close_to_metro,
    coalesce(metro_count_300m, 0) AS metro_count_300m,
    coalesce(metro_count_500m, 0) AS metro_count_500m,
    geo_cluster
FROM dated_sales AS sale
LEFT JOIN metro_access USING (longitude, latitude)
LEFT JOIN nearest_centers USING (longitude, latitude)
