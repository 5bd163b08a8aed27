WITH memberships AS (
    SELECT DISTINCT uid, chapter_id,
        (SELECT max(created_at)::DATE FROM changesets WHERE uid = members.uid) AS last_upload,
        (SELECT max(created_at)::DATE - 90 FROM changesets) AS cutoff
    FROM members
)
SELECT chapter_id, count(*) AS members, count(*) FILTER (last_upload > cutoff) AS active,
    count(*) FILTER (last_upload <= cutoff) AS lapsed,
    count(*) - count(last_upload) AS never_mapped, max(last_upload) AS last_day
FROM memberships
GROUP BY ALL
