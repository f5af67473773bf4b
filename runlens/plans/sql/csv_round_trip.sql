SELECT run_id, nullif(character, '') AS character, ascension, nullif(game_mode, '') AS game_mode,
       nullif(seed, '') AS seed, nullif(killed_by_encounter, '') AS killed_by, start_time, win
FROM archive
