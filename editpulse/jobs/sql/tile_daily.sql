SELECT epoch(edit_day)::INT AS timestamp, uid, quadkey[1:10] AS quadkey,
    min(chapter_id) AS chapter_id, sum(all_feats)::BIGINT AS all_feats,
    list_avg([place[1] FOR place IN list(DISTINCT [lon, lat])]) AS lon,
    list_avg([place[2] FOR place IN list(DISTINCT [lon, lat])]) AS lat
FROM {{edits}}
GROUP BY 1, 2, 3
