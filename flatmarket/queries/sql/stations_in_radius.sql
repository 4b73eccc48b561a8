-- uses: stop_distances
SELECT *
FROM stop_distances
SEMI JOIN mutations USING (longitude, latitude)
WHERE dist_km <= 0.5
