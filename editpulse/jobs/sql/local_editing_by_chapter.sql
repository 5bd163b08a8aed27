WITH points AS (
    SELECT * FROM {{edits}} WHERE chapter_id IS NOT NULL
), containing AS (
    SELECT lon, lat, list(edit_country) AS names FROM {{countries_of_points}} GROUP BY ALL
), classed AS (
    SELECT *, coalesce(list_contains(names, country), false) AS at_home
    FROM points LEFT JOIN containing USING (lon, lat)
)
SELECT chapter_id,
    sum(if(at_home, all_feats, 0))::BIGINT AS home_feats,
    sum(if(NOT at_home AND names IS NOT NULL, all_feats, 0))::BIGINT AS abroad_feats,
    sum(if(names IS NULL, all_feats, 0))::BIGINT AS unplaced_feats,
    median(km_to_university) AS median_km
FROM classed
GROUP BY ALL
