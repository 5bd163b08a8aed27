WITH points AS {{edits}}
SELECT * EXCLUDE (mappers) FROM {{chapter_map_of_points}}
