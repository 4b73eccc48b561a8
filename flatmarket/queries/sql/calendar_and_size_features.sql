-- uses: dated_sales
SELECT id_mutation, date_mutation, surface_reelle_bati, nombre_pieces_principales, year, month, day_of_week,
    days_since_start, dist_center, surface_per_piece, is_studio, is_large, surface_category
FROM dated_sales
