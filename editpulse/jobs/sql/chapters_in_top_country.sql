WITH leader AS (
    SELECT edit_country FROM {{top_edited_countries}} ORDER BY month DESC, rank LIMIT 1
), chapters AS (
    SELECT edit_country, chapter, count(DISTINCT uid) AS mappers,
        sum(all_feats)::BIGINT AS all_feats
    FROM {{placed_edits}} JOIN leader USING (edit_country)
    WHERE chapter IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY all_feats DESC, chapter))::INT AS rank, *
FROM chapters
QUALIFY rank <= 5
