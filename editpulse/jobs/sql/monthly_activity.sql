WITH months AS (
    SELECT month,
        sum(new_buildings)::BIGINT AS new_buildings, sum(new_highways)::BIGINT AS new_highways,
        sum(new_amenities)::BIGINT AS new_amenities,
        sum(edited_buildings)::BIGINT AS edited_buildings,
        sum(edited_highways)::BIGINT AS edited_highways,
        sum(edited_amenities)::BIGINT AS edited_amenities,
        count(DISTINCT uid) AS users, count(DISTINCT chapter) AS chapters
    FROM {{edits}}
    WHERE month < DATE '2024-10-01'
    GROUP BY ALL
)
SELECT 'all_time' AS period, * FROM months
UNION ALL SELECT 'last_1200_days', * FROM months WHERE month > DATE '2024-10-01' - 1200
UNION ALL SELECT 'last_year', * FROM months WHERE month > DATE '2024-10-01' - 365
