SELECT changeset, uid, edit_day, new_features, edited_features, edited_elements, deleted_elements
FROM {{member_changesets}} JOIN {{changeset_totals}} ON id = changeset
