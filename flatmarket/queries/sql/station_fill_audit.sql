-- uses: described_sales, station_stats
SELECT name AS column_name, value.*
FROM (
    UNPIVOT (
        SELECT {
            'train_missing': count(if(split = 'train' AND COLUMNS('^station_') IS NULL, 1, NULL)),
            'test_missing': count(if(split = 'test' AND COLUMNS('^station_') IS NULL, 1, NULL)),
            'train_mean': avg(if(split = 'train', COLUMNS('^station_'), NULL))
        }
        FROM described_sales
        LEFT JOIN station_stats USING (nearest_metro_station)
    ) ON *
)
