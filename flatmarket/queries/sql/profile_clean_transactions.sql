-- uses: column_profiles
SELECT * EXCLUDE (table_name)
FROM column_profiles
WHERE table_name = 'clean'
