SELECT uid, quadkey, edit_day, count(*) AS total_changesets, sum(num_changes)::BIGINT AS sum_edits,
    min(min_lon) AS min_lon, max(max_lon) AS max_lon,
    min(min_lat) AS min_lat, max(max_lat) AS max_lat,
    list_avg([centre[1] FOR centre IN list(DISTINCT [center_lon, center_lat])]) AS centroid_lon,
    list_avg([centre[2] FOR centre IN list(DISTINCT [center_lon, center_lat])]) AS centroid_lat
FROM {{member_changesets}}
WHERE diameter < 1000
GROUP BY 1, 2, 3
