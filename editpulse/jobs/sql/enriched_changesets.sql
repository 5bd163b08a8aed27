SELECT * EXCLUDE (changeset)
FROM {{member_changesets}} JOIN {{changeset_totals}} ON id = changeset
WHERE diameter < 1000
