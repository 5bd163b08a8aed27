SELECT month,
    sum(new_features)::BIGINT AS new_features, sum(new_buildings)::BIGINT AS new_buildings,
    sum(new_highways)::BIGINT AS new_highways, sum(new_amenities)::BIGINT AS new_amenities,
    sum(edited_features)::BIGINT AS edited_features,
    count(DISTINCT chapter) AS chapters, count(DISTINCT uid) AS mappers
FROM {{edits}}
GROUP BY ALL
