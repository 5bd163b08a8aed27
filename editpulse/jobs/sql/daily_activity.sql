WITH points AS {{edits}}
SELECT * FROM {{timeline_of_points}}
