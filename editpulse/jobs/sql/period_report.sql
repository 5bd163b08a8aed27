WITH regulars AS (
    SELECT count(*) AS ever, count(*) FILTER (active_in_slice) AS lately
    FROM {{active_contributors}}
), report AS (
    SELECT [
        'From 2024-01-01 through 2024-08-17',
        format('Mappers: {:,} of {:,} ever', mappers, (SELECT mappers FROM {{overall_counts}})),
        format('Chapters: {:,} of {:,} ever', chapters, (SELECT chapters FROM {{overall_counts}})),
        format('First-time mappers: {:,}', new_mappers),
        (SELECT format('Mappers with 42 days or more: {:,} of {:,}', lately, ever) FROM regulars),
        format('Buildings: {:,} new, {:,} edited', new_buildings, edited_buildings),
        format('Highways: {:,} new, {:,} edited', new_highways, edited_highways),
        format('Amenities: {:,} new, {:,} edited', new_amenities, edited_amenities),
        format('Other: {:,} new, {:,} edited', new_other, edited_other)
    ] AS lines
    FROM {{slice_summary}}
)
SELECT generate_subscripts(lines, 1)::INT AS line, unnest(lines) AS text FROM report
