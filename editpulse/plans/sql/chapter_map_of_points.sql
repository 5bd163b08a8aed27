-- The chapter map of the edits in an enclosing query's "points".
SELECT strftime(edit_day, '%Y-%m-%d') AS date, chapter, quadkey[1:8] AS quadkey,
    count(DISTINCT uid) AS mappers,
    sum(amenities)::INT AS amenities, sum(buildings)::INT AS buildings,
    sum(highways)::INT AS highways, sum(all_feats - amenities - buildings - highways)::INT AS other,
    list_avg([place[1] FOR place IN list(DISTINCT [lon, lat])]) AS lon,
    list_avg([place[2] FOR place IN list(DISTINCT [lon, lat])]) AS lat
FROM points
GROUP BY 1, 2, 3
