WITH first_attempts AS (
    SELECT seed, profile_id, run_id, win, floor_count, CASE WHEN run_time > 0 THEN run_time END AS run_time
    FROM decided
    WHERE game_mode = 'daily' AND day IS NOT NULL AND seed IS NOT NULL AND profile_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seed, profile_id ORDER BY start_time, run_id) = 1
)
SELECT seed, (row_number() OVER by_merit)::INT AS position,
       profile_id, run_id, win, floor_count AS floors_reached, run_time
FROM first_attempts
WINDOW by_merit AS (PARTITION BY seed ORDER BY win DESC, floor_count DESC, run_time NULLS LAST, run_id)
QUALIFY position <= 10
