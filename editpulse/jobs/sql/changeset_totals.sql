WITH versions AS (
    SELECT changeset, visible, map_keys(tags) AS keys,
        element_version = 1 AS is_new, element_type = 'node' AS is_node, len(keys) > 0 AS is_tagged
    FROM planet_history
    WHERE changeset IN (SELECT id FROM {{member_changesets}})
)
SELECT changeset,
    count(*) FILTER (is_new AND 'highway' IN keys) AS new_highways,
    count(*) FILTER (is_new AND 'building' IN keys) AS new_buildings,
    count(*) FILTER (is_new AND 'amenity' IN keys) AS new_amenities,
    count(*) FILTER (NOT is_new AND 'highway' IN keys) AS edited_highways,
    count(*) FILTER (NOT is_new AND 'building' IN keys) AS edited_buildings,
    count(*) FILTER (NOT is_new AND 'amenity' IN keys) AS edited_amenities,
    count(*) FILTER (is_new) AS new_features,
    count(*) FILTER (NOT is_new AND is_tagged) AS edited_features,
    count(*) FILTER (NOT is_new AND NOT is_tagged AND is_node AND visible) AS edited_vertices,
    count(*) FILTER (NOT is_new) AS edited_elements,
    count(*) FILTER (NOT visible) AS deleted_elements,
    count(*) FILTER (NOT visible AND is_node) AS deleted_nodes
FROM versions
WHERE NOT (is_new AND is_node AND NOT is_tagged)
GROUP BY ALL
