WITH newest AS (
    SELECT max(created_at)::DATE::VARCHAR AS ds FROM changesets
), published AS (
    SELECT ds, uid, edit_day, new_features, edited_features
    FROM daily_stats
    WHERE ds IS DISTINCT FROM (SELECT ds FROM newest)
    UNION ALL
    SELECT (SELECT ds FROM newest), uid, edit_day, new_features, edited_features
    FROM {{rollup_figures}}
)
SELECT ds, count(*) AS row_count, count(DISTINCT uid) AS mappers, max(edit_day) AS latest_day,
    sum(new_features)::BIGINT AS new_features, sum(edited_features)::BIGINT AS edited_features
FROM published
GROUP BY ALL
