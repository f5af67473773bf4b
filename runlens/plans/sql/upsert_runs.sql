SELECT run_id, upload_id, profile_id, character, ascension, game_mode, start_time, win,
       killed_by_encounter AS killed_by, player_count, floor_count AS floors_reached
FROM latest WHERE NOT is_delete
