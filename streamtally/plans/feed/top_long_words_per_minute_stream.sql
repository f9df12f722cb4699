SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, word))::INT AS place,
    word, count(*) AS word_count
FROM feed_words
WHERE length(word) > 5
GROUP BY window_end, word
QUALIFY place <= 3
