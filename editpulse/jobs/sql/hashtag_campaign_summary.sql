SELECT hashtag, min(edit_day) AS first_day, max(edit_day) AS last_day,
    count(DISTINCT uid) AS mappers, count(DISTINCT chapter_id) AS chapters,
    count(DISTINCT quadkey) AS tiles, sum(all_feats)::BIGINT AS all_feats
FROM (
    SELECT *, unnest(list_distinct([lower(trim(typed, ' ')) FOR typed IN hashtags])) AS hashtag
    FROM {{edits}}
)
WHERE hashtag != ''
GROUP BY ALL
