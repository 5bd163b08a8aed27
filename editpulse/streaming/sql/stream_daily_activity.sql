WITH latest AS (
    SELECT DISTINCT ON (id) *, created_at::DATE AS day
    FROM changeset_feed
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND num_changes >= 0
    ORDER BY id, seq DESC
), volumes AS (
    SELECT day, count(*) AS changesets, count(*) - count(closed_at) AS open_changesets,
        sum(num_changes)::BIGINT AS changes, count(DISTINCT uid) AS users
    FROM latest SEMI JOIN members USING (uid)
    GROUP BY ALL
), reach AS (
    SELECT day, count(DISTINCT chapter_id) AS chapters
    FROM latest JOIN members USING (uid)
    GROUP BY ALL
)
SELECT * FROM volumes JOIN reach USING (day)
