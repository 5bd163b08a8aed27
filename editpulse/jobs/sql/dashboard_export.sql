SELECT file, records, (SELECT coalesce(sum(all_feats), 0)::BIGINT FROM {{edits}}) AS all_feats
FROM (VALUES
    ('daily_activity.csv', (SELECT count(*) FROM {{daily_activity}})),
    ('daily_chapter_activity.geojson', (SELECT count(*) FROM {{daily_chapter_activity}})),
    ('z8_weekly.geojsonseq', (SELECT count(*) FROM {{tile_weekly}} WHERE zoom = 8)),
    ('z10_weekly.geojsonseq', (SELECT count(*) FROM {{tile_weekly}} WHERE zoom = 10)),
    ('z15_daily.geojsonseq', (SELECT count(*) FROM {{point_daily}})),
    ('z15_daily_bboxes.geojsonseq', (SELECT count(*) FROM {{bbox_daily}}))
) AS files(file, records)
