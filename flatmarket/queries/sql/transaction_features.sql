-- uses: described_sales
SELECT * EXCLUDE (split)
FROM described_sales
