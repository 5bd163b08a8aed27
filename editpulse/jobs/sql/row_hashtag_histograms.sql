SELECT edit_day, uid, quadkey,
    coalesce(list_histogram(hashtags)::MAP(VARCHAR, INT), MAP {}) AS hashtags_hist,
    cardinality(hashtags_hist)::INT AS distinct_hashtags,
    coalesce(len(hashtags), 0)::INT AS total_hashtags
FROM {{edits}}
