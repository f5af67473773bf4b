WITH entries AS (
    SELECT *, lag(first_state) OVER (PARTITION BY run_id ORDER BY floor) AS entry
    FROM floors JOIN decided USING (run_id)
)
SELECT act, least(greatest(10 * entry.current_hp::HUGEINT // entry.max_hp, 0), 9)::INT AS hp_band,
       count(*) AS fights, count(*) FILTER (died AND floor = floor_count) AS deaths,
       deaths / fights AS death_rate, avg(win::INT) AS win_rate
FROM entries
WHERE map_point_type = 'boss' AND entry.current_hp IS NOT NULL AND entry.max_hp > 0
GROUP BY 1, 2
