SELECT room.model_id AS model_id, count(*) AS fights, count(DISTINCT run_id) AS runs,
       avg(room.turns_taken) AS mean_turns, avg(damage) AS mean_damage, median(damage::DOUBLE) AS median_damage,
       count(DISTINCT run_id) FILTER (killed_by_encounter = room.model_id) AS kills, kills / runs AS kill_rate
FROM (SELECT run_id, first_state.damage_taken AS damage, unnest(rooms) AS room FROM floors)
JOIN solo USING (run_id)
WHERE starts_with(room.model_id, 'ENCOUNTER.')
GROUP BY 1
