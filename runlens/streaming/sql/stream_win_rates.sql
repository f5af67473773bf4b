SELECT character, ascension, count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate
FROM latest
WHERE upload_id IS NOT NULL AND NOT is_delete AND player_count = 1 AND win IS NOT NULL
GROUP BY ALL
