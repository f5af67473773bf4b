SELECT upload_id, run_id, act, floor, player_idx, map_point_type, state.current_hp AS current_hp,
       state.max_hp AS max_hp, state.current_gold AS current_gold, state.damage_taken AS damage_taken
FROM version_states WHERE upload_id IS NOT NULL
