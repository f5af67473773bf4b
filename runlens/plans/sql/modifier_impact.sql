WITH ruled AS (
    SELECT character, ascension, win, unnest(list_distinct(modifiers)) AS modifier FROM decided
),
plain AS (
    SELECT character, ascension, avg(win::INT) AS baseline
    FROM decided WHERE coalesce(len(list_distinct(modifiers)), 0) = 0 GROUP BY ALL
)
SELECT modifier, count(*) AS runs, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate,
       avg(baseline) AS expected_win_rate
FROM ruled LEFT JOIN plain
     ON ruled.character IS NOT DISTINCT FROM plain.character AND ruled.ascension IS NOT DISTINCT FROM plain.ascension
GROUP BY modifier
