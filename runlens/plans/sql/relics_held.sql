WITH held AS (
    SELECT run_id, player_idx, unnest(player.relics) AS relic,
           (generate_subscripts(player.relics, 1) - 1)::INT AS relic_idx
    FROM (SELECT run_id, unnest(players) AS player, (generate_subscripts(players, 1) - 1)::INT AS player_idx
          FROM archive)
)
SELECT held.run_id, player_idx, relic_idx, relic.id AS relic_id,
       relic.floor_added_to_deck AS floor_added_to_deck, act, map_point_type
FROM held LEFT JOIN floors ON floors.run_id = held.run_id AND floor = relic.floor_added_to_deck
