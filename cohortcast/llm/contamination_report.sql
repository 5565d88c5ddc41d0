-- The words of each document that lie in a window of a benchmark item, found by joining all windows of both.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
        AS phrase
    FROM items
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM doc_windows JOIN item_windows USING (phrase)
), counted AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(counted.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, counted.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN counted USING (doc_id)
