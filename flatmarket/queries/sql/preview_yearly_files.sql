-- uses: ingest_yearly_files
SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INTEGER AS row_no
FROM ingest_yearly_files
QUALIFY row_no <= 5
