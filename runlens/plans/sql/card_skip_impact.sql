WITH skipping AS (
    SELECT run_id,
           count(*) FILTER (
               act = 1 AND map_point_type IS DISTINCT FROM 'shop' AND len(first_state.card_choices) > 0
               AND len([offer FOR offer IN first_state.card_choices IF offer.was_picked]) = 0
           ) AS skips
    FROM floors GROUP BY run_id HAVING max(act) > 1
)
SELECT character, skips, count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate,
       avg(len(players[1].deck)) AS mean_deck_size
FROM skipping JOIN decided USING (run_id)
GROUP BY ALL
