WITH shown AS (SELECT run_id, floor, card_id, bool_or(picked) AS picked FROM offers GROUP BY ALL)
SELECT a.card_id AS card_a, b.card_id AS card_b, count(*) AS together,
       count(*) FILTER (a.picked AND NOT b.picked) AS a_only,
       count(*) FILTER (b.picked AND NOT a.picked) AS b_only,
       count(*) FILTER (a.picked AND b.picked) AS both_picked, a_only / nullif(a_only + b_only, 0) AS a_share
FROM shown AS a JOIN shown AS b ON a.run_id = b.run_id AND a.floor = b.floor AND a.card_id < b.card_id
GROUP BY 1, 2
