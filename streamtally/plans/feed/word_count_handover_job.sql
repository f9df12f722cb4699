SELECT word, window_end, word_count,
    (coalesce(history_count, 0) + sum(word_count) OVER (PARTITION BY word ORDER BY window_end))
        ::BIGINT AS total_count
FROM (SELECT word, window_end, count(*) AS word_count FROM feed_words GROUP BY ALL)
LEFT JOIN (SELECT word, count(*) AS history_count FROM corpus_words GROUP BY ALL) USING (word)
