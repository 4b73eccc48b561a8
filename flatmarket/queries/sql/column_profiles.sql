-- uses: clean_transactions
-- The right joins give an empty table one row of nulls, so that its columns are still listed.
WITH raw AS (SELECT sale.* FROM mutations AS sale RIGHT JOIN range(1) ON true),
clean AS (SELECT sale.* FROM clean_transactions AS sale RIGHT JOIN range(1) ON true),
stations AS (SELECT stop.* FROM metro_stations AS stop RIGHT JOIN range(1) ON true),
entries AS (
    SELECT 'raw' AS table_name, *
    FROM (UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM raw) ON *)
    UNION ALL
    SELECT 'clean', *
    FROM (UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM clean) ON *)
    UNION ALL
    SELECT 'stations', *
    FROM (UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM stations) ON *)
), typed AS (
    SELECT table_name, name AS column_name, value.kind IN ('VARCHAR', 'DATE') AS is_text,
        if(is_text, value.text, NULL) AS label,
        if(is_text, NULL, nullif(try_cast(value.text AS DOUBLE), 'NaN')) AS number,
        count(label) OVER (PARTITION BY table_name, name, label) AS frequency
    FROM entries
)
SELECT table_name, column_name,
    count(label) + count(number) AS n_filled,
    if(is_text, count(DISTINCT label), NULL) AS n_distinct,
    first(label ORDER BY frequency DESC, label) AS top_value,
    nullif(max(frequency), 0) AS top_count,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS q1,
    median(number) AS median_value,
    quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value
FROM typed
GROUP BY table_name, column_name, is_text
