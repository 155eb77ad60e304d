WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), words AS (
    SELECT side, id, least(len(words), 10) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), starts AS (
    SELECT side, id, width, place, list(word) OVER (
        PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, width, ahead AS phrase
    FROM starts WHERE side = 'item' AND len(ahead) = width
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + windows.width)) AS place
    FROM starts JOIN windows ON ahead[1] = phrase[1] AND ahead[1:windows.width] = phrase
    WHERE side = 'document'
), leaks AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (id)
WHERE side = 'document'
