WITH campuses AS (
    SELECT DISTINCT ON (chapter_id) chapter_id, chapter_lon, chapter_lat
    FROM members
    WHERE chapter_id IS NOT NULL AND chapter_lon + chapter_lat IS NOT NULL
    GROUP BY chapter_id, chapter_lon, chapter_lat
    ORDER BY chapter_id, count(DISTINCT uid) DESC, chapter_lon, chapter_lat
), nearby AS (
    SELECT chapter_id, uid, is_member, EXISTS (
        SELECT * FROM members WHERE uid = uploads.uid AND chapter_id = campuses.chapter_id
    ) AS is_own
    FROM {{located_changesets}} AS uploads
    JOIN campuses ON lat BETWEEN chapter_lat - 1 AND chapter_lat + 1
    WHERE sin(radians(lat - chapter_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(chapter_lat)) * sin(radians(lon - chapter_lon) / 2) ** 2
        <= sin(25 / 6371.01 / 2) ** 2
)
SELECT chapter_id, count(*) AS changesets, count(*) FILTER (is_own) AS by_own_members,
    count(*) FILTER (is_member AND NOT is_own) AS by_other_members,
    count(*) FILTER (NOT is_member) AS by_outsiders,
    count(DISTINCT uid) FILTER (NOT is_member) AS outside_accounts
FROM nearby
GROUP BY ALL
