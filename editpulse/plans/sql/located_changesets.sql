-- Everyone's changesets that are small enough to be placed on the map, at their centres.
SELECT *, center_lon AS lon, center_lat AS lat,
    coalesce(uid IN (SELECT uid FROM members), false) AS is_member
FROM {{measured_changesets}}
WHERE created_at > TIMESTAMP '2015-01-01' AND diameter < 1000
