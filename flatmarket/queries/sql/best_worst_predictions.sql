-- uses: predicted_test_cells, model_cells
SELECT model_key, side, error_rank::INTEGER AS error_rank, code_postal, year_month,
    round_even(100 * surface_reelle_bati, 0) / 100 AS surface_reelle_bati,
    round_even(100 * nombre_pieces_principales, 0) / 100 AS nombre_pieces_principales,
    round_even(100 * COLUMNS('_price_m2$|^abs_'), 0) / 100
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY model_key, side ORDER BY if(side = 'best', abs_error, -abs_error), code_postal, year_month
    ) AS error_rank
    FROM (SELECT *, unnest(['best', 'worst']) AS side FROM predicted_test_cells)
)
JOIN model_cells USING (split, code_postal, year, month)
WHERE error_rank <= 10
