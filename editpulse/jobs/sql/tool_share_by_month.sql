WITH uses AS (
    SELECT month, uid, unnest(map_keys(tools)) AS tool, unnest(map_values(tools)) AS uploads
    FROM {{edits}}
)
SELECT month, tool, sum(uploads)::BIGINT AS changesets, count(DISTINCT uid) AS mappers,
    sum(uploads) / nullif(sum(sum(uploads)) OVER (PARTITION BY month), 0) AS share
FROM uses
GROUP BY month, tool
