WITH contributors AS (
    SELECT uid, count(DISTINCT edit_day) AS days,
        uid IN (SELECT uid FROM {{period_edits}}) AS active_in_slice
    FROM {{edits}}
    GROUP BY uid
    HAVING days >= 42
)
SELECT *, count(*) OVER () AS contributors,
    count(*) FILTER (active_in_slice) OVER () AS contributors_in_slice
FROM contributors
