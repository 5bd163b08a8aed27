-- The rollup without its hull, which plain SQL cannot build.
WITH uploads AS (
    SELECT *,
        row_number() OVER (PARTITION BY uid, edit_day, center_lon, center_lat) = 1 AS is_new_centre
    FROM {{enriched_changesets}}
), days AS (
    SELECT edit_day, quadkey, uid,
        avg(center_lon) FILTER (is_new_centre) AS centroid_lon,
        avg(center_lat) FILTER (is_new_centre) AS centroid_lat,
        sum(COLUMNS('^(new|edited|deleted)_'))::BIGINT,
        sum(num_changes)::BIGINT AS sum_edits,
        min(id) AS arbitrary_changeset,
        min(id, 5) AS sample_changeset_ids,
        count(*) AS total_changesets,
        min(COLUMNS('^min_')),
        max(COLUMNS('^max_')),
        sum(area) AS total_area,
        histogram(created_by) AS tools,
        list_sort(flatten(list(hashtags))) AS hashtags
    FROM uploads
    GROUP BY edit_day, quadkey, uid
)
SELECT *,
    2 * 6371.01 * asin(sqrt(
        sin(radians(centroid_lat - chapter_lat) / 2) ** 2
        + cos(radians(centroid_lat)) * cos(radians(chapter_lat))
        * sin(radians(centroid_lon - chapter_lon) / 2) ** 2
    )) AS km_to_university
FROM days JOIN (SELECT DISTINCT * FROM members) USING (uid)
