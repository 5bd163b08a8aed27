SELECT lower(coalesce(gender, '')) AS gender,
    count(DISTINCT uid) AS mappers, count(DISTINCT chapter_id) AS chapters,
    sum(highways)::BIGINT AS highways, sum(buildings)::BIGINT AS buildings,
    sum(amenities)::BIGINT AS amenities, sum(all_feats)::BIGINT AS all_feats
FROM {{placed_edits}}
GROUP BY 1
