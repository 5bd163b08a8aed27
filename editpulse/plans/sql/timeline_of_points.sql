-- The dashboard timeline of the edits in an enclosing query's "points".
WITH days AS (
    SELECT edit_day AS day,
        sum(all_feats)::BIGINT AS all_feats, sum(buildings)::BIGINT AS buildings,
        sum(highways)::BIGINT AS highways, sum(amenities)::BIGINT AS amenities,
        count(DISTINCT uid) AS users, count(DISTINCT chapter_id) AS chapters
    FROM points
    GROUP BY ALL
)
SELECT day,
    avg(all_feats) OVER recent AS all_feats_rolling_avg, all_feats,
    avg(buildings) OVER recent AS buildings_rolling_avg, buildings,
    avg(highways) OVER recent AS highways_rolling_avg, highways,
    avg(amenities) OVER recent AS amenities_rolling_avg, amenities,
    avg(users) OVER recent AS users_rolling_avg, users,
    avg(chapters) OVER recent AS chapters_rolling_avg, chapters
FROM days
WINDOW recent AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
