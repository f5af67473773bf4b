WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS number, * FROM texts),
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered),
-- A text of fewer than four words keeps the shorter run that starts at its first word.
shingles AS MATERIALIZED (
    SELECT DISTINCT number, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 4
),
sizes AS MATERIALIZED (
    SELECT number, doc_id, count(shingle) AS n_shingles FROM numbered LEFT JOIN shingles USING (number) GROUP BY ALL
),
intersections AS (
    SELECT a.number AS here, b.number AS there, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT here, there
    FROM intersections JOIN sizes a ON a.number = here JOIN sizes b ON b.number = there
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT number, doc_id AS reached FROM sizes
    UNION
    SELECT there, reached FROM reachable JOIN links ON number = here
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (number)
GROUP BY number, doc_id, n_shingles
