"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WORDS_OUTSIDE_REPEATS = r"""
WITH split AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc, place, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), repeated AS (
    SELECT doc, place, true AS repeats FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), judged AS (
    SELECT doc, place, word,
           count(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM placed LEFT JOIN repeated USING (doc, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT doc, doc_id FROM split) LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
"""
