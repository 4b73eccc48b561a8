-- uses: described_sales
SELECT * REPLACE (
        if(station_surface_std = 0, 1, station_surface_std) AS station_surface_std,
        if(station_rooms_std = 0, 1, station_rooms_std) AS station_rooms_std
    ),
    4 * measured.station_surface_std AS station_surface_range
FROM (
    SELECT nearest_metro_station,
        round_even(100 * avg(surface_reelle_bati), 0) / 100 AS station_avg_surface,
        round_even(100 * stddev_samp(surface_reelle_bati), 0) / 100 AS station_surface_std,
        round_even(100 * median(surface_reelle_bati), 0) / 100 AS station_median_surface,
        count(*) AS station_tx_count,
        round_even(100 * avg(nombre_pieces_principales), 0) / 100 AS station_avg_rooms,
        round_even(100 * stddev_samp(nombre_pieces_principales), 0) / 100 AS station_rooms_std,
        round_even(100 * median(nombre_pieces_principales), 0) / 100 AS station_median_rooms
    FROM described_sales
    WHERE split = 'train' AND nearest_metro_station IS NOT NULL
    GROUP BY nearest_metro_station
) AS measured
