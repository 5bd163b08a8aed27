WITH points AS (
    SELECT *, center_lon AS lon, center_lat AS lat FROM {{member_changesets}} WHERE diameter < 1000
)
SELECT make_date(year(edit_day), month(edit_day), 15) AS month, edit_a3,
    count(*) AS changesets, sum(num_changes)::BIGINT AS changes, count(DISTINCT uid) AS mappers
FROM points JOIN {{countries_of_points}} USING (lon, lat)
GROUP BY ALL
