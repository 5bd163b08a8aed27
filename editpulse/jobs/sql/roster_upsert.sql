WITH states AS (
    SELECT *, false AS removed FROM members
    UNION ALL BY NAME
    SELECT * EXCLUDE (pulled_at) FROM member_updates
)
SELECT * EXCLUDE (removed)
FROM states
QUALIFY row_number() OVER (PARTITION BY uid, chapter_id ORDER BY seq DESC NULLS LAST) = 1
    AND NOT removed
