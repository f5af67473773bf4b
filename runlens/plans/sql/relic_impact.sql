WITH holders AS (
    SELECT run_id, win, relic.id AS relic_id, min(relic.floor_added_to_deck) AS pickup
    FROM (SELECT run_id, win, unnest(players[1].relics) AS relic FROM decided)
    WHERE relic.id IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT pickup, avg(win::INT) AS baseline
    FROM (SELECT DISTINCT pickup FROM holders) JOIN decided ON floor_count >= pickup
    GROUP BY ALL
)
SELECT relic_id, count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate,
       avg(pickup) AS mean_floor_added, avg(baseline) AS expected_win_rate
FROM holders LEFT JOIN baselines USING (pickup)
GROUP BY ALL
