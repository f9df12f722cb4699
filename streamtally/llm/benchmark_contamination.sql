WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width
    FROM split WHERE NOT is_document AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_document, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {'start': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}
    ), recursive := true)
    FROM split JOIN widths ON is_document OR width = least(len(words), 10)
), hits AS (
    SELECT found.doc_id, item.item_id,
        unnest(range(found.start, found.start + found.width)) AS place
    FROM windows found JOIN windows item USING (phrase)
    WHERE found.is_document AND NOT item.is_document
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE is_document
