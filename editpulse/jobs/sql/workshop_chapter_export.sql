WITH points AS (
    SELECT * FROM {{positioned_stats}}
    WHERE ds = (SELECT max(ds) FROM daily_stats)
        AND centroid IS NOT NULL AND edit_day >= DATE '2023-01-01'
)
SELECT * EXCLUDE (quadkey) FROM {{chapter_map_of_points}}
