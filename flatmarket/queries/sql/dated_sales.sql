-- uses: chrono_split
SELECT *,
    year(date_mutation)::INTEGER AS year,
    month(date_mutation)::INTEGER AS month,
    (isodow(date_mutation) - 1)::INTEGER AS day_of_week,
    (date_mutation - min(date_mutation) OVER ())::INTEGER AS days_since_start,
    111 * sqrt((longitude - 2.3384444444444446e0) ^ 2 + (latitude - 48.86152777777778e0) ^ 2) AS dist_center,
    surface_reelle_bati / nombre_pieces_principales AS surface_per_piece,
    (nombre_pieces_principales = 1)::INTEGER AS is_studio,
    (nombre_pieces_principales >= 4)::INTEGER AS is_large,
    CASE WHEN surface_reelle_bati <= 40 THEN 'small' WHEN surface_reelle_bati <= 80 THEN 'medium' ELSE 'large' END
        AS surface_category
FROM chrono_split
