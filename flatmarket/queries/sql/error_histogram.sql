-- uses: predicted_test_cells
SELECT model_key, bin_no, bin_start, bin_end,
    count(*) FILTER (error >= bin_start AND (error < bin_end OR bin_no = n_bins)) AS n_cells
FROM (
    SELECT *, lowest + (bin_no - 1) * width AS bin_start, lowest + bin_no * width AS bin_end
    FROM (
        SELECT model_key, min(error) AS lowest, (max(error) - lowest) / 50 AS width, if(width = 0, 1, 50) AS n_bins
        FROM predicted_test_cells
        GROUP BY model_key
    )
    JOIN (SELECT range::INTEGER AS bin_no FROM range(1, 51)) ON bin_no <= n_bins
)
JOIN predicted_test_cells USING (model_key)
GROUP BY ALL
