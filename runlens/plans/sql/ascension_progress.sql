WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id, character, ascension ORDER BY start_time, run_id) AS n
    FROM decided
    WHERE profile_id IS NOT NULL AND character IS NOT NULL AND ascension IS NOT NULL AND day IS NOT NULL
)
SELECT character, ascension, sum(tries)::BIGINT AS runs, count(*) AS profiles, count(needed) AS profiles_won,
       avg(needed) AS mean_attempts, max(needed) AS max_attempts
FROM (SELECT profile_id, character, ascension, count(*) AS tries, min(n) FILTER (win) AS needed
      FROM attempts GROUP BY ALL)
GROUP BY ALL
