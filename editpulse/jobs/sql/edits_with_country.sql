SELECT edit_day, uid, chapter_id, quadkey, all_feats, lon, lat,
    edit_country, edit_a3, edit_continent, edit_subregion
FROM {{placed_edits}}
