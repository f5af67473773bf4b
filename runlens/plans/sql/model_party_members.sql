WITH members AS (
    SELECT run_id, (place - 1)::INT AS player_idx, player.id AS player_id, player.character AS character, win
    FROM (SELECT run_id, win, unnest(players) AS player, generate_subscripts(players, 1) AS place
          FROM archive WHERE player_count > 1)
),
own AS (
    SELECT states.run_id, owners.player_idx, floor, state
    FROM states
    JOIN (SELECT run_id, player_id, min(player_idx) AS player_idx FROM members GROUP BY ALL) AS owners
      ON states.run_id = owners.run_id AND state.player_id = owners.player_id
    QUALIFY row_number() OVER (PARTITION BY states.run_id, floor, owners.player_idx ORDER BY states.player_idx) = 1
),
totals AS (
    SELECT run_id, player_idx, count(*) AS floors,
           sum(len([offer FOR offer IN state.card_choices IF offer.was_picked])) AS picks,
           sum(state.damage_taken) AS damage, sum(state.gold_gained) AS gold,
           count(*) FILTER (state.current_hp = lowest) AS weakest, arg_max(state, floor) AS final
    FROM (SELECT *, min(state.current_hp) OVER (PARTITION BY run_id, floor) AS lowest FROM own)
    GROUP BY ALL
)
SELECT members.*, coalesce(totals.floors, 0) AS floors, coalesce(picks, 0)::BIGINT AS cards_picked,
       coalesce(damage, 0) / nullif(sum(damage) OVER party, 0) AS damage_share,
       coalesce(gold, 0) / nullif(sum(gold) OVER party, 0) AS gold_share,
       coalesce(weakest, 0) AS floors_weakest, final.current_hp AS last_hp, final.current_gold AS last_gold
FROM members LEFT JOIN totals USING (run_id, player_idx)
WINDOW party AS (PARTITION BY run_id)
