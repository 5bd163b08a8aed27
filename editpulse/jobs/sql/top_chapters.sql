SELECT chapter, (row_number() OVER (ORDER BY sum(all_feats) DESC, chapter))::INT AS rank,
    count(DISTINCT uid) AS mappers,
    sum(new_features)::BIGINT AS new_features, sum(edited_features)::BIGINT AS edited_features,
    sum(sum_edits)::BIGINT AS sum_edits, sum(all_feats)::BIGINT AS all_feats,
    sum(highways)::BIGINT AS highways, sum(buildings)::BIGINT AS buildings,
    sum(amenities)::BIGINT AS amenities
FROM {{period_edits}}
WHERE chapter IS NOT NULL
GROUP BY chapter
