WITH points AS (
    SELECT * FROM {{positioned_stats}} WHERE ds = '2024-06-09' AND centroid IS NOT NULL
)
SELECT day, (SELECT count(*) FROM daily_stats WHERE ds = '2024-06-09') AS snapshot_rows,
    * EXCLUDE (day)
FROM {{timeline_of_points}}
ORDER BY day
LIMIT 100
