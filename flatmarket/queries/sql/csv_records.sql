-- uses: csv_fields
SELECT *, CASE
    WHEN names IS NULL THEN 'no_header'
    WHEN is_open THEN 'open_quote'
    WHEN len(fields) != len(names) THEN 'field_count'
    WHEN whole_number != ''
        AND (NOT regexp_full_match(whole_number, '-?[0-9]+') OR try_cast(whole_number AS BIGINT) IS NULL)
        THEN 'bad_number'
    WHEN len(list_filter(decimals, lambda text: text != '' AND NOT
        (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)))) > 0
        THEN 'bad_number'
    END AS reason
FROM (
    SELECT line.*, list_transform(head.fields, lambda name: trim(name, ' ')) AS names,
        line.fields[list_position(names, if(line.source = 'stations', 'Commune code Insee', 'code_postal'))]
            AS whole_number,
        list_transform(
            if(
                line.source = 'stations',
                ['Longitude', 'Latitude'],
                ['valeur_fonciere', 'surface_reelle_bati', 'nombre_pieces_principales', 'longitude', 'latitude']
            ),
            lambda wanted: line.fields[list_position(names, wanted)]
        ) AS decimals
    FROM csv_fields AS line
    LEFT JOIN csv_fields AS head ON head.source = line.source AND head.file_name = line.file_name AND head.line_no = 1
    WHERE line.line_no != 1 AND line.line_text != ''
)
