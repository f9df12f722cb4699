SELECT one.word AS first_word, two.word AS second_word, count(*) AS pair_count
FROM corpus_words AS one
JOIN corpus_words AS two ON two.seq = one.seq AND two.word_no = one.word_no + 1
GROUP BY ALL
