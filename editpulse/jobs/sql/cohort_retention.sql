WITH months AS (
    SELECT uid, month, min(month) OVER (PARTITION BY uid) AS cohort FROM {{edits}}
), sizes AS (
    SELECT cohort, count(DISTINCT uid) AS cohort_size FROM months GROUP BY ALL
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
    count(DISTINCT uid) AS mappers, cohort_size, count(DISTINCT uid) / cohort_size AS retention
FROM months JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
