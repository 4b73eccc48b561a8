-- uses: dated_sales
WITH cells AS (
    SELECT code_postal, year, month, count(*) OVER () AS n FROM dated_sales WHERE split = 'train' GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (n),
    len(list_filter(range(1, 6), lambda folds_left: cell_no > n - folds_left * (n // 6)))::INTEGER AS fold_of_5,
    len(list_filter(range(1, 4), lambda folds_left: cell_no > n - folds_left * (n // 4)))::INTEGER AS fold_of_3
FROM (
    SELECT 'time' AS ordering, *, row_number() OVER (ORDER BY year, month, code_postal) AS cell_no FROM cells
    UNION ALL
    SELECT 'postal', *, row_number() OVER (ORDER BY code_postal, year, month) FROM cells
)
