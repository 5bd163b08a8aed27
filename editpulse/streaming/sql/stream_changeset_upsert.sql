WITH good AS (
    SELECT * FROM changeset_feed
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND num_changes >= 0 AND (
        coalesce(min_lat, min_lon, max_lat, max_lon) IS NULL
        OR min_lat BETWEEN -90 AND max_lat AND max_lat <= 90
            AND min_lon BETWEEN -180 AND max_lon AND max_lon <= 180
    )
)
SELECT DISTINCT ON (id) id, seq, uid, created_at, closed_at, num_changes, comments_count,
    min_lat, min_lon, max_lat, max_lon, tags['hashtags'] AS hashtags
FROM (SELECT * FROM changesets UNION ALL BY NAME SELECT * FROM good)
ORDER BY id, seq DESC NULLS LAST
