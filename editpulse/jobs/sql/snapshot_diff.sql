WITH figures AS (
    SELECT ds,
        {'edit_day': edit_day, 'uid': uid, 'quadkey': quadkey, 'chapter_id': chapter_id} AS work,
        count(*) AS row_count, sum(new_features + edited_features)::BIGINT AS feats,
        sum(sum_edits)::BIGINT AS edits
    FROM daily_stats
    GROUP BY ALL
)
SELECT unnest(coalesce(earlier.work, later.work)),
    CASE
        WHEN earlier.ds IS NULL THEN 'added' WHEN later.ds IS NULL THEN 'removed' ELSE 'changed'
    END AS status,
    earlier.row_count AS old_rows, later.row_count AS new_rows,
    earlier.feats AS old_feats, later.feats AS new_feats,
    earlier.edits AS old_edits, later.edits AS new_edits
FROM (SELECT * FROM figures WHERE ds = '2024-06-09') AS earlier
FULL JOIN (SELECT * FROM figures WHERE ds = '2024-10-20') AS later
    ON earlier.work IS NOT DISTINCT FROM later.work
WHERE (old_rows, old_feats, old_edits) IS DISTINCT FROM (new_rows, new_feats, new_edits)
