SELECT 'mappers_per_month_with_gender.csv' AS file, count(*) AS records,
    coalesce(sum(mappers), 0)::BIGINT AS mappers, coalesce(sum(all_feats), 0)::BIGINT AS features
FROM {{monthly_gender}}
UNION ALL
SELECT 'gender_totals.csv', count(*),
    coalesce(sum(mappers), 0)::BIGINT, coalesce(sum(all_feats), 0)::BIGINT
FROM {{gender_totals}}
UNION ALL
SELECT 'edits_per_country.csv', count(*),
    coalesce(sum(mappers), 0)::BIGINT, coalesce(sum(features_edited), 0)::BIGINT
FROM {{edits_per_country}}
