WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeated AS (SELECT passage, true AS is_repeated FROM windows GROUP BY passage HAVING count(*) > 1),
judged AS (
    SELECT number, place, word,
           count(is_repeated) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING) > 0 AS is_removed
    FROM windows LEFT JOIN repeated USING (passage)
),
kept AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM judged
    WHERE NOT is_removed
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (number)
