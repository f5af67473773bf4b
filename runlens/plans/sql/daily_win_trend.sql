WITH days AS (
    SELECT character, day, count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate
    FROM decided WHERE day IS NOT NULL GROUP BY ALL
)
SELECT days.*, count(*) AS runs_7d, avg(win::INT) AS win_rate_7d, count(DISTINCT profile_id) AS profiles_7d
FROM days JOIN decided
  ON days.character IS NOT DISTINCT FROM decided.character AND decided.day BETWEEN days.day - 6 AND days.day
GROUP BY ALL
