WITH work AS (
    SELECT chapter_id, edit_day, quadkey[1:10] AS quadkey, uid, all_feats, hashtags,
        edit_day = min(edit_day) OVER (PARTITION BY uid) AS is_debut
    FROM {{edits}}
), events AS (
    SELECT chapter_id, edit_day, quadkey, count(DISTINCT uid) AS mappers,
        count(DISTINCT uid) FILTER (is_debut) AS newcomers, sum(all_feats)::BIGINT AS all_feats
    FROM work
    GROUP BY ALL
), uses AS (
    SELECT chapter_id, edit_day, quadkey, hashtag, count(*) AS times
    FROM (SELECT *, unnest(hashtags) AS hashtag FROM work)
    WHERE hashtag != ''
    GROUP BY ALL
), favourites AS (
    SELECT chapter_id, edit_day, quadkey, first(hashtag ORDER BY times DESC, hashtag) AS top_hashtag
    FROM uses
    GROUP BY ALL
)
SELECT * FROM events LEFT JOIN favourites USING (chapter_id, edit_day, quadkey)
WHERE chapter_id IS NOT NULL AND mappers >= 2
