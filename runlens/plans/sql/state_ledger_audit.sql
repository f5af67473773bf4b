WITH steps AS (
    SELECT this.run_id, this.floor, this.player_idx, this.state AS s, last.state AS p
    FROM states AS this JOIN states AS last
      ON this.run_id = last.run_id AND this.player_idx = last.player_idx AND this.floor = last.floor + 1
),
checks AS (
    SELECT *, 'current_gold' AS measure, s.current_gold AS actual,
           p.current_gold::HUGEINT + coalesce(s.gold_gained, 0) - coalesce(s.gold_lost, 0)
               - coalesce(s.gold_spent, 0) - coalesce(s.gold_stolen, 0) AS balance
    FROM steps
    UNION ALL
    SELECT *, 'current_hp', s.current_hp,
           p.current_hp::HUGEINT + coalesce(s.hp_healed, 0) - coalesce(s.damage_taken, 0)
    FROM steps
    UNION ALL
    SELECT *, 'max_hp', s.max_hp, p.max_hp::HUGEINT + coalesce(s.max_hp_gained, 0) - coalesce(s.max_hp_lost, 0)
    FROM steps
)
SELECT run_id, floor, player_idx, measure, try_cast(balance AS BIGINT) AS expected, actual
FROM checks WHERE balance != actual
