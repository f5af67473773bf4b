SELECT run_id, profile_id, character, ascension, game_mode, win, was_abandoned,
       coalesce(len(map_point_history), 0) AS acts_entered, floor_count AS floors_reached,
       map_point_history[-1][-1].player_stats[1].current_hp AS last_hp,
       map_point_history[-1][-1].player_stats[1].current_gold AS last_gold
FROM solo
