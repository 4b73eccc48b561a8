-- uses: dated_sales
WITH history AS (SELECT code_postal, count(*) AS n FROM dated_sales WHERE split = 'train' GROUP BY code_postal)
SELECT *, transaction_count / total_transactions_train AS market_activity_ratio
FROM (
    SELECT split, code_postal, year, month,
        count(*) AS transaction_count,
        coalesce(n, 0) AS historical_tx_count,
        coalesce(n, (SELECT avg(n) FROM history)) AS total_transactions_train
    FROM dated_sales
    LEFT JOIN history USING (code_postal)
    GROUP BY split, code_postal, year, month, n
)
