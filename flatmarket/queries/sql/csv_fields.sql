-- Every line as a list of fields, read one character at a time.
SELECT source, file_name, line_no, line_text,
    scan.state = 'quoted' AS is_open,
    list_append(scan.fields, scan.field) AS fields
FROM (
    SELECT *, list_reduce(
        list_transform(
            string_split(',' || line_text, ''),
            lambda letter: {'state': 'start', 'field': '', 'fields': []::VARCHAR[], 'letter': letter}
        ),
        lambda seen, next: {
            'state': CASE
                WHEN seen.state = 'quoted' THEN if(next.letter = '"', 'closed', 'quoted')
                WHEN next.letter = ',' THEN 'start'
                WHEN next.letter = '"' AND seen.state != 'plain' THEN 'quoted'
                ELSE 'plain' END,
            'field': CASE
                WHEN next.letter = ',' AND seen.state != 'quoted' THEN ''
                WHEN next.letter = '"' AND seen.state IN ('start', 'quoted') THEN seen.field
                ELSE seen.field || next.letter END,
            'fields': if(next.letter = ',' AND seen.state != 'quoted',
                list_append(seen.fields, seen.field), seen.fields),
            'letter': next.letter
        }
    ) AS scan
    FROM (
        SELECT 'mutations' AS source, * FROM mutation_file_lines
        UNION ALL
        SELECT 'stations', * FROM station_file_lines
    )
)
