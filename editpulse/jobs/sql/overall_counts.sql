SELECT count(*) AS rows_read, count(*) - count(centroid) AS null_geometries,
    max(edit_day) AS latest_day,
    count(DISTINCT uid) FILTER (centroid IS NOT NULL) AS mappers,
    count(DISTINCT chapter) FILTER (centroid IS NOT NULL) AS chapters
FROM daily_stats
WHERE ds = '2024-10-20'
