SELECT edit_day AS day, sum(all_feats)::BIGINT AS all_feats,
    (sum(sum(all_feats)) OVER (ORDER BY edit_day))::BIGINT AS cumulative_feats
FROM {{placed_edits}}
WHERE edit_continent = 'Africa' AND edit_day > DATE '2018-01-01'
GROUP BY edit_day
