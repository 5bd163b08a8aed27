WITH visits AS (
    SELECT DISTINCT uid, edit_day FROM {{edits}}
), calendar AS (
    SELECT unnest(generate_series(min(edit_day), max(edit_day), INTERVAL 1 DAY))::DATE AS day
    FROM visits
)
SELECT day, count(DISTINCT uid) FILTER (edit_day > day - 30) AS mappers_30d,
    count(DISTINCT uid) AS mappers_365d
FROM calendar LEFT JOIN visits ON edit_day BETWEEN day - 364 AND day
GROUP BY day
