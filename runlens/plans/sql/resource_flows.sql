SELECT *, (gold_gained - gold_spent - gold_lost - gold_stolen) / floors AS net_gold_per_floor,
       (hp_healed - damage_taken) / floors AS net_hp_per_floor
FROM (SELECT win, act, map_point_type, count(*) AS floors, count(DISTINCT run_id) AS runs,
             coalesce(sum(first_state.gold_gained), 0)::BIGINT AS gold_gained,
             coalesce(sum(first_state.gold_spent), 0)::BIGINT AS gold_spent,
             coalesce(sum(first_state.gold_lost), 0)::BIGINT AS gold_lost,
             coalesce(sum(first_state.gold_stolen), 0)::BIGINT AS gold_stolen,
             coalesce(sum(first_state.damage_taken), 0)::BIGINT AS damage_taken,
             coalesce(sum(first_state.hp_healed), 0)::BIGINT AS hp_healed
      FROM floors JOIN decided USING (run_id)
      GROUP BY ALL)
