WITH numbered AS (
    SELECT word, window_end, arrived_ms + 2000 AS fire_at, row_number() OVER pane AS number,
        count(*) OVER (pane RANGE BETWEEN UNBOUNDED PRECEDING AND 2000 FOLLOWING) AS word_count
    FROM feed_words
    WINDOW pane AS (PARTITION BY word, window_end ORDER BY arrived_ms)
)
SELECT DISTINCT word, window_end, fire_at, word_count
FROM numbered
WHERE number % 6 = 0 AND fire_at < window_end
