SELECT month, ds, sum(all_feats)::BIGINT AS all_feats,
    count(DISTINCT uid) AS users, count(DISTINCT chapter) AS chapters
FROM {{positioned_stats}}
WHERE ds = (SELECT max(ds) FROM daily_stats) AND centroid IS NOT NULL
GROUP BY ALL
