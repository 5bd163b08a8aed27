SELECT chapter_id, epoch(edit_day)::INT AS timestamp, all_feats, amenities, buildings, highways,
    lon, lat
FROM {{edits}}
