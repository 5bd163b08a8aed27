SELECT id, uid, created_at::DATE AS edit_day, num_changes,
    string_split(tags['hashtags'], ';') AS hashtags,
    regexp_extract(tags['created_by'], '^[^ ]*') AS created_by,
    quadkey, center_lon, center_lat, min_lat, min_lon, max_lat, max_lon, diameter,
    coalesce(2 * 6371010.0 ** 2 * abs(
        atan(tan(radians(max_lon - min_lon) / 2) * sin(radians(max_lat)))
        - atan(tan(radians(max_lon - min_lon) / 2) * sin(radians(min_lat)))
    ), 0) AS area
FROM {{measured_changesets}}
WHERE created_at > TIMESTAMP '2015-01-01' AND uid IN (SELECT uid FROM members)
