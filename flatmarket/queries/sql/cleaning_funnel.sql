-- uses: filled_candidates, complete_sales, clean_transactions
SELECT code_postal,
    count(*) FILTER (step = 'raw') AS n_raw,
    count(*) FILTER (step = 'apartment') AS n_apartment,
    count(*) FILTER (step = 'sale') AS n_sale,
    count(*) FILTER (step = 'surface') AS n_surface,
    count(*) FILTER (step = 'filled') AS n_price_filled,
    count(*) FILTER (step = 'complete') AS n_complete,
    count(*) FILTER (step = 'clean') AS n_clean
FROM (
    SELECT code_postal, 'raw' AS step FROM mutations
    UNION ALL SELECT code_postal, 'apartment' FROM mutations WHERE type_local = 'Appartement'
    UNION ALL SELECT code_postal, 'sale' FROM mutations WHERE type_local = 'Appartement' AND nature_mutation = 'Vente'
    UNION ALL SELECT code_postal, 'surface' FROM filled_candidates
    UNION ALL SELECT code_postal, 'filled' FROM filled_candidates WHERE was_filled
    UNION ALL SELECT code_postal, 'complete' FROM complete_sales
    UNION ALL SELECT code_postal, 'clean' FROM clean_transactions
)
GROUP BY code_postal
