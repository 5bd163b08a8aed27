WITH found AS (
    SELECT changeset AS id, count(*) AS versions,
        bool_and(element_type = 'node' AND element_version = 1 AND cardinality(tags) = 0) AS bare
    FROM planet_history
    GROUP BY ALL
), screened AS (
    SELECT year(created_at)::INT AS year, num_changes, coalesce(versions, 0) AS versions,
        CASE
            WHEN uid IS NULL OR uid NOT IN (SELECT uid FROM members) THEN 'not_member'
            WHEN created_at <= TIMESTAMP '2015-01-01' THEN 'too_early'
            WHEN min_lat + min_lon + max_lat + max_lon IS NULL THEN 'no_bounds'
            WHEN diameter >= 1000 THEN 'too_wide'
            WHEN bare IS NULL THEN 'no_history'
            WHEN bare THEN 'nothing_counted'
            ELSE 'kept'
        END AS outcome
    FROM {{measured_changesets}} LEFT JOIN found USING (id)
)
SELECT year, outcome, count(*) AS changesets, sum(num_changes)::BIGINT AS num_changes,
    sum(versions)::BIGINT AS history_rows, count(*) FILTER (versions != num_changes) AS mismatched
FROM screened
GROUP BY ALL
