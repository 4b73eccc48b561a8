-- uses: model_cells
-- One row per cell and numeric column.
SELECT cell.*, feature_name, value
FROM (
    SELECT struct_pack(split, code_postal, year, month) AS cell, COLUMNS(* EXCLUDE (split, date_mutation))::DOUBLE
    FROM model_cells
) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (cell))))
