WITH uses AS (
    SELECT created_at::DATE AS day, num_changes,
        unnest(list_distinct(
            [lower(trim(typed, ' ')) FOR typed IN string_split(tags['hashtags'], ';')]
        )) AS hashtag
    FROM changesets
)
SELECT window_start, hashtag, count(*) AS changesets, sum(num_changes)::BIGINT AS changes
FROM (SELECT *, day - unnest(range(7))::INT AS window_start FROM uses)
WHERE hashtag != ''
GROUP BY ALL
