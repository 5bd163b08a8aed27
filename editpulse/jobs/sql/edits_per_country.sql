SELECT edit_a3, count(DISTINCT uid) AS mappers, count(DISTINCT chapter) AS chapters,
    sum(all_feats)::BIGINT AS features_edited, 2023 AS year
FROM {{placed_edits}}
WHERE year(edit_day) = 2023
GROUP BY edit_a3
