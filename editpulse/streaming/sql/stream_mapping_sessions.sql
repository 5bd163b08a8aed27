WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY uid ORDER BY created_at) AS gap
    FROM changesets SEMI JOIN members USING (uid)
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 60 MINUTES) OVER (PARTITION BY uid ORDER BY created_at) AS n
    FROM gaps
)
SELECT uid, min(created_at) AS session_start, max(created_at) AS session_end,
    date_sub('second', min(created_at), max(created_at)) AS seconds,
    count(*) AS changesets, sum(num_changes)::BIGINT AS changes
FROM numbered
GROUP BY uid, n
