-- The countries that contain each position in an enclosing query's "points", tested edge by edge.
WITH rings AS (
    SELECT edit_a3, unnest(rings) AS ring FROM countries
), ends AS (
    SELECT edit_a3, unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b FROM rings
), edges AS (
    SELECT edit_a3,
        if(a.lat <= b.lat, a.lon, b.lon) AS x1, least(a.lat, b.lat) AS y1,
        if(a.lat <= b.lat, b.lon, a.lon) AS x2, greatest(a.lat, b.lat) AS y2
    FROM ends
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM (SELECT DISTINCT lon, lat FROM points) JOIN edges ON lat BETWEEN y1 AND y2
), contained AS (
    SELECT lon, lat, edit_a3
    FROM sides
    GROUP BY ALL
    HAVING bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER (side > 0 AND lat < y2) % 2 = 1
)
SELECT lon, lat, edit_country, edit_a3, edit_continent, edit_subregion
FROM contained JOIN countries USING (edit_a3)
