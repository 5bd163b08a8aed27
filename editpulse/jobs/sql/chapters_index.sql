SELECT DISTINCT ON (chapter_id)
    chapter_id, chapter, city, country, university, chapter AS chapter_name
FROM {{edits}}
ORDER BY chapter_id, edit_day DESC, uid DESC, chapter, city, country, university
