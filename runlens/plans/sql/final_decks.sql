WITH held AS (
    SELECT run_id, player_idx, card.id AS card_id, count(*) AS copies,
           min(card.floor_added_to_deck) AS first_floor_added
    FROM (SELECT run_id, player_idx, unnest(player.deck) AS card
          FROM (SELECT run_id, unnest(players) AS player,
                       (generate_subscripts(players, 1) - 1)::INT AS player_idx
                FROM archive))
    GROUP BY ALL
),
gained AS (
    SELECT run_id, player_idx, card_id, count(*) AS times_gained
    FROM (SELECT run_id, player_idx, unnest(state.cards_gained).id AS card_id FROM states)
    GROUP BY ALL
)
SELECT run_id, player_idx, card_id, coalesce(copies, 0) AS copies,
       coalesce(times_gained, 0) AS times_gained, first_floor_added
FROM held FULL JOIN gained USING (run_id, player_idx, card_id)
WHERE card_id IS NOT NULL
