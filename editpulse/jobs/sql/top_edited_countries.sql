WITH totals AS (
    SELECT month, edit_country, sum(all_feats)::BIGINT AS all_feats
    FROM {{placed_edits}}
    WHERE month > DATE '2024-10-01' - 90
    GROUP BY ALL
)
SELECT month,
    (row_number() OVER (PARTITION BY month ORDER BY all_feats DESC, edit_country))::INT AS rank,
    edit_country, all_feats
FROM totals
QUALIFY rank <= 15
