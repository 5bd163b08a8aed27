WITH days AS (
    SELECT uid, edit_day, dense_rank() OVER (PARTITION BY uid ORDER BY edit_day) AS n FROM {{edits}}
)
SELECT uid, min(edit_day) AS first_day, min(edit_day) FILTER (n = 42) AS milestone_day,
    (milestone_day - first_day)::INT AS days_to_milestone, max(n) AS days
FROM days
GROUP BY uid
HAVING max(n) >= 42
