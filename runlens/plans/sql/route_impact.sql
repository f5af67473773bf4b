WITH stretches AS (
    SELECT run_id, win, act, map_point_type AS first_type,
           lead(map_point_type) OVER way AS second_type, lead(map_point_type, 2) OVER way AS third_type,
           sum(coalesce(first_state.damage_taken, 0)) OVER (way ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS damage
    FROM floors JOIN decided USING (run_id)
    WINDOW way AS (PARTITION BY run_id, act ORDER BY floor)
)
SELECT act, first_type, second_type, third_type, count(*) AS stretches, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (win) / count(DISTINCT run_id) AS win_rate, avg(damage) AS mean_damage
FROM stretches
WHERE first_type IS NOT NULL AND second_type IS NOT NULL AND third_type IS NOT NULL
GROUP BY ALL
