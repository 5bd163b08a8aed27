WITH versions AS (
    SELECT DISTINCT ON (element_type, id, element_version) * FROM planet_history WHERE visible
), compared AS (
    SELECT edit.*, earlier.tags AS earlier_tags,
        unnest(list_distinct(map_keys(edit.tags) || map_keys(earlier.tags))) AS tag_key
    FROM versions edit JOIN versions earlier USING (element_type, id)
    WHERE edit.element_version = earlier.element_version + 1
        AND edit.uid IN (SELECT uid FROM members)
)
SELECT year(edited_at)::INT AS year, tag_key,
    CASE
        WHEN NOT map_contains(earlier_tags, tag_key) THEN 'added'
        WHEN NOT map_contains(tags, tag_key) THEN 'removed'
        ELSE 'altered'
    END AS change,
    count(*) AS edits, count(DISTINCT (element_type, id)) AS elements,
    count(DISTINCT uid) AS mappers
FROM compared
WHERE tags[tag_key] IS DISTINCT FROM earlier_tags[tag_key]
GROUP BY ALL
