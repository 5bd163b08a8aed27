-- The edits of the default reporting period.
SELECT * FROM {{edits}} WHERE edit_day >= DATE '2024-01-01' AND edit_day < DATE '2024-08-18'
