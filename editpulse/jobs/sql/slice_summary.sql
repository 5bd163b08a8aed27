WITH counted AS (
    SELECT uid, chapter, new_buildings, new_highways, new_amenities,
        new_features - new_buildings - new_highways - new_amenities AS new_other,
        edited_buildings, edited_highways, edited_amenities,
        edited_features - edited_buildings - edited_highways - edited_amenities AS edited_other,
        uid NOT IN (SELECT uid FROM {{edits}} WHERE edit_day < DATE '2024-01-01') AS is_newcomer
    FROM {{period_edits}}
)
SELECT count(DISTINCT uid) AS mappers, count(DISTINCT chapter) AS chapters,
    count(DISTINCT uid) FILTER (is_newcomer) AS new_mappers,
    coalesce(sum(COLUMNS('^(new|edited)_')), 0)::BIGINT
FROM counted
