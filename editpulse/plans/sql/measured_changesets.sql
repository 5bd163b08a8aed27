-- Every changeset with its centre, the centre's zoom-15 tile and the length of its box's diagonal.
WITH centred AS (
    SELECT *,
        (min_lon + max_lon) / 2 AS center_lon,
        (min_lat + max_lat) / 2 AS center_lat,
        sin(radians(max_lat - min_lat) / 2) ** 2
            + cos(radians(min_lat)) * cos(radians(max_lat))
            * sin(radians(max_lon - min_lon) / 2) ** 2 AS haversine,
        sin(radians(least(greatest(center_lat, -89), 89))) AS sine
    FROM changesets
), tiled AS (
    SELECT *,
        floor(32768 * ((center_lon + 180) / 360))::INT AS column_number,
        floor(32768 * (0.5 - ln((1 + sine) / (1 - sine)) / (4 * pi())))::INT AS row_number,
        least(greatest(column_number, 0), 32767) AS x,
        least(greatest(row_number, 0), 32767) AS y
    FROM centred
)
SELECT * EXCLUDE (haversine, sine, column_number, row_number, x, y),
    2 * 6371.01 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS diameter,
    CASE WHEN center_lon + center_lat IS NOT NULL THEN
        array_to_string([(x >> n) % 2 + 2 * ((y >> n) % 2) FOR n IN range(14, -1, -1)], '')
    END AS quadkey
FROM tiled
