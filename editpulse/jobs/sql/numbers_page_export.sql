WITH series AS {{monthly_activity}}
SELECT 'top_edited_countries.json' AS file, count(DISTINCT month) AS records,
    min(month) AS first_month, max(month) AS last_month, sum(all_feats)::BIGINT AS total
FROM {{top_edited_countries}}
UNION ALL
SELECT 'monthly_activity_' || period || '.json', count(month), min(month), max(month),
    sum(new_buildings)::BIGINT
FROM (VALUES ('all_time'), ('last_1200_days'), ('last_year')) AS periods(period)
LEFT JOIN series USING (period)
GROUP BY period
UNION ALL
SELECT 'chapters_and_uids.jsonp', count(*), NULL, NULL, NULL FROM {{chapters_index}}
