-- uses: cell_values
SELECT split, code_postal, year, month, feature_name, filled_value,
    (filled_value - avg(learned) OVER input)
        / if(min(learned) OVER input = max(learned) OVER input, 1, stddev_pop(learned) OVER input) AS scaled_value
FROM (
    SELECT *,
        coalesce(value, median(if(split = 'train', value, NULL)) OVER (PARTITION BY feature_name)) AS filled_value,
        if(split = 'train', filled_value, NULL) AS learned
    FROM cell_values
    WHERE feature_name NOT IN ('price_per_sqrtm', 'valeur_fonciere', 'historical_tx_count')
)
WINDOW input AS (PARTITION BY feature_name)
