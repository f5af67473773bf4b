SELECT run_id, upload_id, act, floor, player_idx, map_point_type,
       state.current_hp AS current_hp, state.max_hp AS max_hp, state.current_gold AS current_gold
FROM version_states AS s
SEMI JOIN latest ON s.run_id = latest.run_id AND s.upload_id IS NOT DISTINCT FROM latest.upload_id
