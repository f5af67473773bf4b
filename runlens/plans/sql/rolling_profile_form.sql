WITH numbered AS (
    SELECT run_id, profile_id, win, row_number() OVER career AS run_number,
           (sum(win::INT) OVER career)::BIGINT AS wins_so_far,
           avg(win::INT) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS recent_win_rate
    FROM archive
    WHERE profile_id IS NOT NULL AND win IS NOT NULL AND day IS NOT NULL
    WINDOW career AS (PARTITION BY profile_id ORDER BY start_time, run_id)
)
SELECT * EXCLUDE (win),
       if(win, 1, -1) * row_number() OVER (
           PARTITION BY profile_id, win, if(win, run_number - wins_so_far, wins_so_far) ORDER BY run_number
       ) AS streak
FROM numbered
