WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row_no
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), positions AS (
    SELECT row_no, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts
), windows AS (
    SELECT row_no, item_id, start, width, ahead[:width] AS words
    FROM (SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start
                                     ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
          FROM positions)
    JOIN widths ON width <= len(ahead) AND (item_id IS NULL OR width = least(n_words, 10))
), hits AS (
    SELECT document.row_no, item.item_id, unnest(range(document.start, document.start + document.width)) AS position
    FROM windows document JOIN windows item USING (words)
    WHERE document.item_id IS NULL AND item.item_id IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN (SELECT row_no, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
           FROM hits GROUP BY row_no) USING (row_no)
WHERE item_id IS NULL
