-- The words of each document that lie in a benchmark window, from a join on the windows' text.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS width FROM words WHERE item_id IS NOT NULL AND len(w) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(w) - width + 2)) AS start,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS phrase
    FROM words JOIN widths ON item_id IS NULL OR width = least(len(w), 13)
), covered AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN (SELECT * FROM windows WHERE item_id IS NOT NULL) b USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id)) AS items FROM covered GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, coalesce(20 * n >= len(w), false) AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
