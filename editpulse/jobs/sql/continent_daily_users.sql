SELECT edit_day AS day, count(DISTINCT uid) AS users,
    CASE WHEN row_number() OVER (ORDER BY edit_day) >= 7 THEN
        avg(count(DISTINCT uid)) OVER (ORDER BY edit_day ROWS 6 PRECEDING)
    END AS users_rolling_avg
FROM {{placed_edits}}
WHERE edit_continent = 'Africa' AND edit_day > DATE '2018-01-01'
GROUP BY edit_day
