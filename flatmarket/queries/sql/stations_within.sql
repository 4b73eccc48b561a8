-- uses: described_sales
SELECT id_mutation, longitude, latitude, metro_count_300m, metro_count_500m
FROM described_sales
