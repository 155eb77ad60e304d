WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, true AS repeated
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, place, word
    FROM words LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
), remainders AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN remainders USING (doc_id)
