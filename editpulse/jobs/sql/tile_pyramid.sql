WITH tiles AS (
    SELECT quadkey[1:zoom] AS quadkey, zoom::INT AS zoom, count(*) AS row_count,
        count(DISTINCT uid) AS mappers, sum(all_feats)::BIGINT AS all_feats,
        max(edit_day) AS last_day
    FROM (SELECT *, unnest(range(1, 16)) AS zoom FROM {{edits}})
    GROUP BY 1, 2
)
SELECT quadkey, zoom,
    list_sum([(quadkey[zoom - n]::INT % 2) << n FOR n IN range(zoom)])::INT AS x,
    list_sum([(quadkey[zoom - n]::INT // 2) << n FOR n IN range(zoom)])::INT AS y,
    row_count, mappers, all_feats, last_day
FROM tiles
