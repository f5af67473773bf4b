WITH gaps AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY profile_id ORDER BY start_time) AS gap
    FROM uploads WHERE NOT is_delete AND profile_id IS NOT NULL AND day IS NOT NULL
)
SELECT profile_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS uploads,
       count(DISTINCT run_id) AS runs, count(DISTINCT run_id) FILTER (win) AS runs_won
FROM (SELECT *, count(*) FILTER (gap > 7200) OVER (PARTITION BY profile_id ORDER BY start_time) AS sitting
      FROM gaps)
GROUP BY profile_id, sitting
