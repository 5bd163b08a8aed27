WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY chapter_id) AS tiles
    FROM (SELECT DISTINCT chapter_id, quadkey FROM {{edits}})
)
SELECT a.chapter_id AS chapter_a, b.chapter_id AS chapter_b, count(*) AS shared_tiles,
    a.tiles AS tiles_a, b.tiles AS tiles_b, count(*) / (a.tiles + b.tiles - count(*)) AS jaccard
FROM holdings AS a JOIN holdings AS b ON a.quadkey = b.quadkey AND a.chapter_id < b.chapter_id
GROUP BY chapter_a, chapter_b, tiles_a, tiles_b
