-- uses: latest_records
SELECT id_mutation, n_versions, published_at::DATE AS published_on,
    count(*) AS n_records,
    count(*) FILTER (type_local = 'Appartement') AS n_apartments,
    sum(nullif(surface_reelle_bati, 'NaN')) FILTER (type_local = 'Appartement') AS apartment_surface,
    max(nullif(valeur_fonciere, 'NaN')) AS valeur_fonciere
FROM latest_records
JOIN (SELECT id_mutation, count(DISTINCT published_at) AS n_versions FROM mutation_feed GROUP BY ALL)
    USING (id_mutation)
GROUP BY ALL
