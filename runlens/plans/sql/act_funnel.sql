WITH plans AS (
    SELECT run_id, win, died, unnest(acts) AS act_id, generate_subscripts(acts, 1)::INT AS act FROM decided
),
walked AS (
    SELECT run_id, act, act = max(act) OVER (PARTITION BY run_id) AS is_last FROM floors GROUP BY run_id, act
)
SELECT act, act_id, count(*) AS planned, count(is_last) AS entered, count(*) FILTER (is_last AND died) AS deaths,
       count(is_last) FILTER (NOT is_last OR win) AS cleared, cleared / nullif(entered, 0) AS clear_rate
FROM plans LEFT JOIN walked USING (run_id, act)
GROUP BY act, act_id
