SELECT word, window_end, fire_at, count(*) AS word_count,
    '{"count":{"' || word || '":' || count(*) || '}}' AS payload
FROM (SELECT *, unnest(range(window_end, arrived_ms, -4000)) AS fire_at FROM feed_words)
GROUP BY word, window_end, fire_at
