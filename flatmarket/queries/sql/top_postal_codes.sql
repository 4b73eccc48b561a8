-- uses: error_by_postal
SELECT model_key, ranking,
    (row_number() OVER (
        PARTITION BY model_key, ranking
        ORDER BY if(ranking = 'count', n_cells, 0) DESC,
            if(ranking = 'price', mean_actual, mean_abs_error) DESC, code_postal
    ))::INTEGER AS postal_rank,
    code_postal, code_postal::VARCHAR AS postal_label, n_cells, mean_actual, mean_predicted, mean_abs_error
FROM (SELECT *, unnest(['price', 'error', 'count']) AS ranking FROM error_by_postal)
QUALIFY postal_rank <= if(ranking = 'count', 15, 20)
