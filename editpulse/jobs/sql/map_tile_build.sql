WITH shapes(layer, z, all_feats, lons, lats) AS (
    SELECT 'z8agg', 2, all_feats, [lon], [lat] FROM {{tile_weekly}} WHERE zoom = 8
    UNION ALL SELECT 'z10agg', unnest([3, 4, 5]), all_feats, [lon], [lat] FROM {{tile_daily}}
    UNION ALL SELECT 'z15agg', 6, all_feats, [lon], [lat] FROM {{point_daily}}
    UNION ALL SELECT 'z15agg_bbox', 6, all_feats, [west, east], [north, south] FROM {{bbox_daily}}
), corners AS (
    SELECT *,
        [sin(radians(least(greatest(lat, -89), 89))) FOR lat IN lats] AS sines,
        [floor(2 ** z * (0.5 - ln((1 + s) / (1 - s)) / (4 * pi()))) FOR s IN sines] AS rows_down,
        [least(floor(2 ** z * ((lon + 180) / 360)), 2 ** z - 1)::INT FOR lon IN lons] AS xs,
        [least(greatest(y, 0), 2 ** z - 1)::INT FOR y IN rows_down] AS ys
    FROM shapes
), in_columns AS (
    SELECT *, unnest(generate_series(xs[1], xs[-1]))::INT AS x FROM corners
), in_tiles AS (
    SELECT *, unnest(generate_series(ys[1], ys[-1]))::INT AS y FROM in_columns
)
SELECT layer, z, x, y, count(*) AS features, sum(all_feats)::BIGINT AS all_feats
FROM in_tiles
GROUP BY ALL
