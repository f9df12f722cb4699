SELECT conn_id, window_end, count(*) AS total_words,
    '{"count":' || to_json(histogram(word)) || '}' AS payload
FROM feed_words
GROUP BY ALL
