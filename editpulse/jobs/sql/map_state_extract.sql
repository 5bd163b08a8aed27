WITH used AS (
    SELECT DISTINCT ON (element_type, id, element_version) *,
        coalesce(uid IN (SELECT uid FROM members), false) AS by_member
    FROM planet_history
    WHERE edited_at < TIMESTAMP '2024-08-18'
)
SELECT element_type, id, element_version, changeset, edited_at, lon, lat, tags,
    count(*) OVER element AS versions,
    by_member AS last_by_member,
    bool_or(by_member) FILTER (element_version = 1) OVER element AS created_by_member
FROM used
WINDOW element AS (PARTITION BY element_type, id)
QUALIFY element_version = max(element_version) OVER element AND visible
