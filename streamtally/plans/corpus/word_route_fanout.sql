SELECT seq, pos, word,
    CASE
        WHEN length(word) > 5 THEN 'overFive'
        WHEN length(word) = 5 THEN 'equalFive'
        ELSE 'main'
    END AS route
FROM corpus_tokens
