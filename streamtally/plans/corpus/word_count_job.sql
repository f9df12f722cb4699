SELECT word, count(*) AS word_count FROM corpus_words GROUP BY word
