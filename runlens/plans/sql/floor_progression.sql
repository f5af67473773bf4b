WITH changes AS (
    SELECT win, floor, first_state.current_hp::HUGEINT AS hp, first_state.current_gold::HUGEINT AS gold,
           hp - lag(hp) OVER timeline AS hp_change, gold - lag(gold) OVER timeline AS gold_change
    FROM floors JOIN decided USING (run_id)
    WINDOW timeline AS (PARTITION BY run_id ORDER BY floor)
)
SELECT win, floor, count(*) AS runs, avg(hp) AS mean_hp, avg(gold) AS mean_gold,
       avg(hp_change) AS mean_hp_change, avg(gold_change) AS mean_gold_change
FROM changes
GROUP BY ALL
