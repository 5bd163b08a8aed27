SELECT month,
    max(mappers) FILTER (gender = 'female') AS female,
    max(mappers) FILTER (gender = 'male') AS male,
    (sum(mappers) FILTER (gender NOT IN ('female', 'male')))::BIGINT AS other
FROM {{monthly_gender}}
GROUP BY ALL
