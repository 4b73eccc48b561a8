-- uses: sales_in_context
SELECT id_mutation, split, surface_reelle_bati, nombre_pieces_principales, nearest_metro_station, COLUMNS('^station_'),
    surface_vs_station_avg, rooms_vs_station_avg, larger_than_station_median
FROM sales_in_context
