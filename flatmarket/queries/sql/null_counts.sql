-- uses: filled_candidates
SELECT stage, coalesce(column_name, '(total)') AS column_name,
    max(n_rows) AS n_rows, sum(n_missing)::BIGINT AS n_missing
FROM (
    UNPIVOT (
        SELECT 'raw' AS stage, count(*) AS n_rows,
            count(*) - count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = 'nan', NULL, COLUMNS(*)))
        FROM mutations
        UNION ALL BY NAME
        SELECT 'filled' AS stage, count(*) AS n_rows,
            count(*) - count(COLUMNS(* EXCLUDE (postal_median, was_filled, sold_on)))
        FROM filled_candidates
    ) ON COLUMNS(* EXCLUDE (stage, n_rows)) INTO NAME column_name VALUE n_missing
)
GROUP BY stage, ROLLUP (column_name)
