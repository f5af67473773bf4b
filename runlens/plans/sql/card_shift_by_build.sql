WITH rates AS (
    SELECT card_id, build_id, count(*) AS offers, avg(picked::INT) AS pick_rate
    FROM offers JOIN solo USING (run_id)
    WHERE regexp_full_match(build_id, 'v[0-9]{1,9}[.][0-9]{1,9}[.][0-9]{1,9}')
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(build_id) OVER releases AS previous_build, lag(pick_rate) OVER releases AS previous_pick_rate,
           lag(offers) OVER releases AS n, (pick_rate * offers + previous_pick_rate * n) / (offers + n) AS p
    FROM rates
    WINDOW releases AS (PARTITION BY card_id ORDER BY string_split(build_id[2:], '.')::INT[], build_id)
)
SELECT * EXCLUDE (n, p),
       (pick_rate - previous_pick_rate) / nullif(sqrt(p * (1 - p) * (1 / offers + 1 / n)), 0) AS z_score
FROM steps
