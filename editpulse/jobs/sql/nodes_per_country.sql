WITH points AS (
    SELECT * FROM planet_history WHERE element_type = 'node' AND visible AND lon + lat IS NOT NULL
)
SELECT edit_a3, year(edited_at)::INT AS year, count(*) AS node_versions,
    count(*) FILTER (element_version = 1) AS new_nodes,
    count(tags['amenity']) AS amenities, count(DISTINCT uid) AS accounts
FROM points LEFT JOIN {{countries_of_points}} USING (lon, lat)
GROUP BY ALL
