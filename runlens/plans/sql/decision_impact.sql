SELECT card_id, sum(shown)::BIGINT AS offers, sum(taken)::BIGINT AS picks, sum(taken) / sum(shown) AS pick_rate,
       count(win) FILTER (taken > 0) AS runs_taken, avg(win::INT) FILTER (taken > 0) AS win_rate_taken,
       count(win) FILTER (taken = 0) AS runs_skipped, avg(win::INT) FILTER (taken = 0) AS win_rate_skipped
FROM (SELECT run_id, card_id, count(*) AS shown, count(*) FILTER (picked) AS taken FROM offers GROUP BY ALL)
JOIN solo USING (run_id)
GROUP BY ALL
