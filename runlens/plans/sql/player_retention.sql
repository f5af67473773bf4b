WITH played AS (
    SELECT profile_id, date_trunc('week', day)::DATE AS week
    FROM archive WHERE profile_id IS NOT NULL AND day IS NOT NULL
),
debuts AS (SELECT profile_id, min(week) AS first_week FROM played GROUP BY profile_id),
cohorts AS (SELECT first_week, count(*) AS newcomers FROM debuts GROUP BY first_week)
SELECT first_week, (week - first_week) // 7 AS weeks_later, count(DISTINCT profile_id) AS profiles, count(*) AS runs,
       count(DISTINCT profile_id) / any_value(newcomers) AS retention
FROM played JOIN debuts USING (profile_id) JOIN cohorts USING (first_week)
GROUP BY first_week, weeks_later
