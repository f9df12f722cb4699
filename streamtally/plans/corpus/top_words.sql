SELECT (row_number() OVER ranking)::INT AS place, word, word_count,
    sum(word_count) OVER ranking / sum(word_count) OVER () AS coverage
FROM (SELECT word, count(*) AS word_count FROM corpus_words GROUP BY word)
WINDOW ranking AS (ORDER BY word_count DESC, word)
QUALIFY place <= 100
