WITH newest AS (
    SELECT max(created_at)::DATE AS today FROM changesets
), points AS (
    SELECT *, centroid_lon AS lon, centroid_lat AS lat,
        make_date(year(edit_day), month(edit_day), 15) AS month,
        (SELECT date_trunc('month', today)::DATE FROM newest) - month AS days_before
    FROM {{rollup_figures}}
), counts AS (
    SELECT count(DISTINCT edit_day) AS "daily_activity.csv",
        count(DISTINCT (edit_day, chapter, quadkey[1:8])) AS "daily_chapter_activity.geojson",
        count(DISTINCT (yearweek(edit_day), uid, quadkey[1:8])) AS "z8_weekly.geojsonseq",
        count(DISTINCT (edit_day, uid, quadkey[1:10])) AS "z10_daily.geojsonseq",
        count(*) AS "z15_daily.geojsonseq",
        count(*) AS "z15_daily_bboxes.geojsonseq",
        count(DISTINCT [chapter_id]) AS "chapters_and_uids.jsonp",
        count(DISTINCT month) FILTER (days_before > 0) AS "monthly_activity_all_time.json",
        count(DISTINCT month) FILTER (days_before BETWEEN 1 AND 1199)
            AS "monthly_activity_last_1200_days.json",
        count(DISTINCT month) FILTER (days_before BETWEEN 1 AND 364)
            AS "monthly_activity_last_year.json",
        (
            SELECT count(DISTINCT month)
            FROM points JOIN {{countries_of_points}} USING (lon, lat)
            WHERE days_before < 90
        ) AS "top_edited_countries.json"
    FROM points
)
SELECT file, (SELECT today::VARCHAR FROM newest) AS ds, records
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME file VALUE records)
WHERE EXISTS (SELECT * FROM changesets)
