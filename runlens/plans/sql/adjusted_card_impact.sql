WITH first_offers AS (
    SELECT run_id, card_id, act, bool_or(picked) AS took
    FROM offers
    GROUP BY run_id, card_id, act, floor
    QUALIFY floor = min(floor) OVER (PARTITION BY run_id, card_id)
),
strata AS (
    SELECT card_id, count(*) FILTER (took) AS t, count(*) FILTER (NOT took) AS p,
           avg(win::INT) FILTER (took) AS won_t, avg(win::INT) FILTER (NOT took) AS won_p
    FROM first_offers JOIN decided USING (run_id)
    GROUP BY card_id, character, ascension, act
)
SELECT card_id, count(*) AS strata, sum(t)::BIGINT AS runs_taken, sum(p)::BIGINT AS runs_passed,
       weighted_avg(won_t, t * p / (t + p)) AS win_rate_taken,
       weighted_avg(won_p, t * p / (t + p)) AS win_rate_passed
FROM strata WHERE t > 0 AND p > 0
GROUP BY card_id
