SELECT word, if(length(word) > 5, 'overFive', 'equalFive') AS route, count(*) AS word_count,
    count(DISTINCT seq) AS line_count
FROM corpus_words
WHERE length(word) >= 5
GROUP BY word
