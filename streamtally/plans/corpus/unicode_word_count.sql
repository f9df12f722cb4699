SELECT lang, word, count(*) AS word_count
FROM (
    SELECT lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+')) AS word
    FROM documents
)
GROUP BY ALL
