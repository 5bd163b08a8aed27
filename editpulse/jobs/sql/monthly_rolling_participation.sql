SELECT month, chapters, mappers,
    if(count(*) OVER recent = 7, avg(chapters) OVER recent, NULL) AS chapters_rolling_avg,
    if(count(*) OVER recent = 7, avg(mappers) OVER recent, NULL) AS mappers_rolling_avg
FROM {{monthly_totals}}
WINDOW recent AS (ORDER BY month ROWS 6 PRECEDING)
