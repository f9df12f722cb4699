SELECT doc_id, len(found) AS total_words, len(list_distinct(found)) AS distinct_words,
    '{"count":' || coalesce(to_json(list_histogram(found)), '{}') || '}' AS payload
FROM (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+') AS found
    FROM documents
)
