SELECT hashtag, count(*) AS count
FROM (SELECT unnest(hashtags) AS hashtag FROM {{edits}})
GROUP BY ALL
ORDER BY count DESC, hashtag
