WITH measured AS (
    SELECT *,
        2 * 6371.01 * asin(sqrt(
            sin(radians(lat - chapter_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(chapter_lat))
            * sin(radians(lon - chapter_lon) / 2) ** 2
        )) AS km
    FROM {{positioned_stats}}
), checked AS (
    SELECT ds, edit_day,
        centroid IS NULL AS no_centroid,
        greatest(min_lon - lon, lon - max_lon, min_lat - lat, lat - max_lat, 0) > 1e-9
            AS centroid_outside_box,
        edit_day > ds::DATE AS day_after_snapshot,
        chapter_id IS NULL AS no_chapter,
        list_unique(sample_changeset_ids) != least(total_changesets, 5) AS wrong_sample_size,
        coalesce(list_sum(map_values(tools)), 0) > total_changesets AS more_tools_than_changesets,
        edited_features + edited_vertices > edited_elements OR deleted_nodes > deleted_elements
            AS part_exceeds_whole,
        coalesce(abs(km - km_to_university) > 0.001, km IS NOT NULL) AS wrong_distance
    FROM measured
)
SELECT ds, fault, count(*) AS row_count, count(*) FILTER (found) AS faulty_rows,
    max(edit_day) FILTER (found) AS latest_day
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (ds, edit_day)) INTO NAME fault VALUE found)
GROUP BY ALL
