-- Every snapshot row with its centroid's coordinates: the bytes of each, reversed, as a double.
SELECT *,
    (centroid[13:13] || centroid[12:12] || centroid[11:11] || centroid[10:10] || centroid[9:9]
        || centroid[8:8] || centroid[7:7] || centroid[6:6])::BIT::DOUBLE AS lon,
    (centroid[21:21] || centroid[20:20] || centroid[19:19] || centroid[18:18] || centroid[17:17]
        || centroid[16:16] || centroid[15:15] || centroid[14:14])::BIT::DOUBLE AS lat,
    make_date(year(edit_day), month(edit_day), 15) AS month,
    new_features + edited_features AS all_feats,
    new_buildings + edited_buildings AS buildings,
    new_highways + edited_highways AS highways,
    new_amenities + edited_amenities AS amenities
FROM daily_stats
