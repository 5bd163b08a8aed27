WITH points AS {{located_changesets}}
SELECT edit_a3, year(created_at)::INT AS year, count(DISTINCT uid) AS accounts,
    count(*) AS changesets, sum(num_changes)::BIGINT AS changes,
    count(DISTINCT uid) FILTER (is_member) AS members,
    count(*) FILTER (is_member) AS member_changesets,
    coalesce(sum(num_changes) FILTER (is_member), 0)::BIGINT AS member_changes,
    member_changes / nullif(changes, 0) AS member_share
FROM points JOIN {{countries_of_points}} USING (lon, lat)
GROUP BY 1, 2
