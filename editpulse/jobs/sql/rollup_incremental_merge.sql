SELECT DISTINCT uid, quadkey, edit_day, total_changesets, sum_edits, new_features, edited_features,
    centroid_lon, centroid_lat
FROM {{rollup_figures}}
