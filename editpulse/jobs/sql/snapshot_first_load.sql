SELECT '2023-12-11' AS ds, year(edit_day)::INT AS year,
    count(*) AS row_count, count(DISTINCT uid) AS mappers,
    sum(total_changesets)::BIGINT AS total_changesets, sum(sum_edits)::BIGINT AS sum_edits,
    sum(new_features)::BIGINT AS new_features, sum(edited_features)::BIGINT AS edited_features
FROM {{rollup_figures}}
GROUP BY ALL
