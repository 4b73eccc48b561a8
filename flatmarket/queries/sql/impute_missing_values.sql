WITH past AS (
    SELECT name, value, count(*) OVER (PARTITION BY name, value) AS frequency
    FROM (UNPIVOT mutations ON valeur_fonciere, surface_reelle_bati, nombre_pieces_principales, longitude, latitude)
    WHERE type_local = 'Appartement' AND NOT isnan(value)
), learned AS (
    SELECT name, avg(value) AS mean, median(value) AS middle, first(value ORDER BY frequency DESC, value) AS commonest
    FROM past
    GROUP BY name
), published AS (
    SELECT DISTINCT unnest(['mean', 'median', 'most_frequent']) AS strategy,
        record_id, name, nullif(value, 'NaN') AS own
    FROM mutation_feed UNPIVOT INCLUDE NULLS (
        value FOR name IN (valeur_fonciere, surface_reelle_bati, nombre_pieces_principales, longitude, latitude)
    )
    WHERE type_local = 'Appartement'
), filled AS (
    SELECT *,
        coalesce(own, CASE strategy WHEN 'mean' THEN mean WHEN 'median' THEN middle ELSE coalesce(commonest, 0) END)
            AS value
    FROM published
    LEFT JOIN learned USING (name)
)
SELECT strategy, record_id,
    max(value) FILTER (name = 'valeur_fonciere') AS valeur_fonciere,
    max(value) FILTER (name = 'surface_reelle_bati') AS surface_reelle_bati,
    max(value) FILTER (name = 'nombre_pieces_principales') AS nombre_pieces_principales,
    max(value) FILTER (name = 'longitude') AS longitude,
    max(value) FILTER (name = 'latitude') AS latitude,
    (5 - count(own))::INTEGER AS n_missing
FROM filled
GROUP BY strategy, record_id
