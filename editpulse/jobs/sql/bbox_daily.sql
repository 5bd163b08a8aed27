SELECT chapter_id, epoch(edit_day)::INT AS timestamp, all_feats, amenities, buildings, highways,
    min_lon AS west, min_lat AS south, max_lon AS east, max_lat AS north
FROM {{edits}}
