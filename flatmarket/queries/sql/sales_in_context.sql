-- uses: described_sales, station_stats
SELECT *,
    (surface_reelle_bati - station_avg_surface) / station_surface_std AS surface_vs_station_avg,
    (nombre_pieces_principales - station_avg_rooms) / station_rooms_std AS rooms_vs_station_avg,
    if(surface_reelle_bati > station_median_surface, 1, 0) AS larger_than_station_median
FROM (
    SELECT sale.*, coalesce(COLUMNS('^station_'), avg(if(split = 'train', COLUMNS('^station_'), NULL)) OVER ())
    FROM described_sales AS sale
    LEFT JOIN station_stats USING (nearest_metro_station)
)
