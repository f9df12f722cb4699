SELECT word, count(*) AS word_count, min(arrived_ms) AS first_seen, max(arrived_ms) AS last_seen
FROM feed_words
GROUP BY word
