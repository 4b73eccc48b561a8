-- uses: dated_sales
SELECT part AS split,
    count(date_mutation) AS n_sales,
    count(DISTINCT (sale.split, code_postal, year, month)) FILTER (date_mutation IS NOT NULL) AS n_cells,
    min(date_mutation) AS first_date,
    max(date_mutation) AS last_date
FROM (VALUES ('train'), ('test'), ('all')) AS parts (part)
LEFT JOIN dated_sales AS sale ON part IN (sale.split, 'all')
GROUP BY part
