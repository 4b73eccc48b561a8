-- uses: score_saved_models, model_cells
SELECT row_number() OVER (ORDER BY abs_error DESC NULLS LAST, code_postal, year_month) AS row_no, *
FROM (
    SELECT code_postal, year_month,
        round_even(100 * surface_reelle_bati, 0) / 100 AS surface_reelle_bati,
        round_even(100 * nombre_pieces_principales, 0) / 100 AS nombre_pieces_principales,
        round_even(100 * COLUMNS('_price_m2$|^abs_'), 0) / 100
    FROM score_saved_models
    JOIN model_cells USING (split, code_postal, year, month)
    WHERE model_key = 'boosted' AND split = 'test'
)
