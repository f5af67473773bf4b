SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY ascension ORDER BY floor) AS survival
FROM (SELECT ascension, floor, count(*) AS at_risk,
             count(*) FILTER (floor = floor_count AND died) AS deaths,
             count(*) FILTER (floor = floor_count AND NOT died) AS other_ends
      FROM floors JOIN decided USING (run_id)
      GROUP BY ALL)
