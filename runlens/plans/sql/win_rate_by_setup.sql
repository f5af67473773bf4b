SELECT ['character+ascension+game_mode', 'character+ascension', 'character+game_mode', 'character',
        'ascension+game_mode', 'ascension', 'game_mode', 'all']
           [1 + grouping(character, ascension, game_mode)] AS grouped_by,
       character, ascension, game_mode,
       count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate
FROM decided
GROUP BY CUBE (character, ascension, game_mode)
HAVING count(*) > 0
