SELECT build_id, platform_type, count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate
FROM archive WHERE win IS NOT NULL
GROUP BY ALL
