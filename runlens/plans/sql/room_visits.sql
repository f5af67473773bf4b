SELECT run_id, act, floor, room_idx, map_point_type, room.room_type AS room_type, room.model_id AS model_id,
       room.turns_taken AS turns_taken, room.monster_ids AS monster_ids,
       coalesce(len(room.monster_ids), 0) AS monster_count,
       row_number() OVER (PARTITION BY run_id ORDER BY floor DESC, room_idx DESC) = 1 AS is_last_room
FROM (SELECT *, unnest(rooms) AS room, (generate_subscripts(rooms, 1) - 1)::INT AS room_idx FROM floors)
