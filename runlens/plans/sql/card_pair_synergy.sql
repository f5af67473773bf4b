WITH cards AS (
    SELECT *, count(*) OVER (PARTITION BY card_id) AS runs, sum(win::INT) OVER (PARTITION BY card_id) AS wins
    FROM drafted
)
SELECT a.card_id AS card_a, b.card_id AS card_b, count(*) AS runs_both, avg(a.win::INT) AS win_rate_both,
       (a.wins - sum(a.win::INT)) / nullif(a.runs - count(*), 0) AS win_rate_a_only,
       (b.wins - sum(a.win::INT)) / nullif(b.runs - count(*), 0) AS win_rate_b_only,
       count(*) * (SELECT count(*) FROM decided) / (a.runs * b.runs) AS lift
FROM cards AS a JOIN cards AS b ON a.run_id = b.run_id AND a.card_id < b.card_id
GROUP BY a.card_id, a.runs, a.wins, b.card_id, b.runs, b.wins
