WITH released AS (SELECT * FROM decided WHERE regexp_full_match(build_id, 'v[0-9]{1,9}[.][0-9]{1,9}[.][0-9]{1,9}')),
builds AS (
    SELECT *, lag(build_id) OVER releases AS previous_build
    FROM (SELECT DISTINCT character, build_id FROM released)
    WINDOW releases AS (PARTITION BY character ORDER BY string_split(build_id[2:], '.')::INT[], build_id)
),
compared AS (
    SELECT builds.*, run.win,
           (SELECT avg(earlier.win::INT) FROM released AS earlier
            WHERE earlier.build_id = previous_build
              AND earlier.character IS NOT DISTINCT FROM run.character
              AND earlier.ascension IS NOT DISTINCT FROM run.ascension) AS baseline
    FROM released AS run
    JOIN builds ON run.build_id = builds.build_id AND run.character IS NOT DISTINCT FROM builds.character
)
SELECT character, build_id, count(*) AS runs, count_if(win)::BIGINT AS wins, avg(win::INT) AS win_rate,
       previous_build, count(baseline) AS matched_runs,
       avg(win::INT) FILTER (baseline IS NOT NULL) AS matched_win_rate, avg(baseline) AS expected_win_rate
FROM compared
GROUP BY ALL
