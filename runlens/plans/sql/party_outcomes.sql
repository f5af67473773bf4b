SELECT player_count,
       coalesce(array_to_string(list_sort([player.character FOR player IN players]), '+'), '') AS line_up,
       player_count > 1 AS is_multiplayer, count(*) AS runs, count(win) AS decided,
       count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate, avg(floor_count) AS mean_floors
FROM archive
GROUP BY ALL
