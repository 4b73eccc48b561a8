-- uses: described_sales
WITH learned AS (
    SELECT name, list(value ORDER BY value)[2:] AS categories, first(value ORDER BY n DESC, value) AS commonest
    FROM (
        SELECT name, value, count(*) AS n
        FROM (UNPIVOT described_sales ON surface_category, nearest_metro_line)
        WHERE split = 'train'
        GROUP BY name, value
    )
    GROUP BY name
)
SELECT id_mutation, split, surface_category, nearest_metro_line,
    list_transform(
        coalesce(surface.categories, []),
        lambda category: (category = coalesce(surface_category, surface.commonest))::INTEGER
    ) AS surface_flags,
    list_transform(
        coalesce(line.categories, []),
        lambda category: (category = coalesce(nearest_metro_line, line.commonest))::INTEGER
    ) AS line_flags
FROM described_sales
LEFT JOIN learned AS surface ON surface.name = 'surface_category'
LEFT JOIN learned AS line ON line.name = 'nearest_metro_line'
