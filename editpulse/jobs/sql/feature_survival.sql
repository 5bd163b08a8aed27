WITH fates AS (
    SELECT first.element_type, first.id, year(first.edited_at)::INT AS year,
        map_keys(first.tags) AS keys,
        bool_or(other.uid != first.uid) AS touched,
        NOT arg_max(other.visible, other.element_version) AS gone
    FROM planet_history AS first JOIN planet_history AS other USING (element_type, id)
    WHERE first.element_version = 1 AND first.uid IN (SELECT uid FROM members)
    GROUP BY ALL
)
SELECT feature_class, year, count(*) AS created,
    count(*) FILTER (touched) AS touched_by_others, count(*) FILTER (gone) AS deleted
FROM (SELECT *, unnest(keys) AS feature_class FROM fates)
WHERE feature_class IN ('building', 'highway', 'amenity')
GROUP BY ALL
