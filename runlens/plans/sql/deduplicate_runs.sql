SELECT min(run_id) AS run_id, first(profile_id ORDER BY run_id) AS profile_id,
       count(*) AS copies, count(DISTINCT profile_id) AS profiles
FROM run_logs
GROUP BY acts, ascension, build_id, game_mode, killed_by_encounter, killed_by_event, map_point_history,
         modifiers, platform_type, players, run_time, schema_version, seed, start_time, was_abandoned, win
