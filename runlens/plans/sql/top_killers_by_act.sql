WITH counts AS (
    SELECT character, act,
           CASE WHEN killed_by_encounter != 'NONE.NONE' THEN killed_by_encounter
                ELSE killed_by_event END AS cause,
           count(*) AS deaths
    FROM decided JOIN floors USING (run_id)
    WHERE NOT win AND floor = floor_count AND cause != 'NONE.NONE'
    GROUP BY ALL
)
SELECT character, act,
       (row_number() OVER (PARTITION BY character, act ORDER BY deaths DESC, cause))::INT AS position,
       cause, deaths, deaths / sum(deaths) OVER (PARTITION BY character, act) AS share
FROM counts
QUALIFY position <= 5
