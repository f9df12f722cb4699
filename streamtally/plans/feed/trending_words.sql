WITH counts AS (
    SELECT window_end, word, count(*) AS word_count FROM feed_words GROUP BY ALL
),
scored AS (
    SELECT now.window_end, now.word, now.word_count,
        coalesce(sum(past.word_count), 0)::BIGINT AS earlier_count,
        now.word_count / (earlier_count + 10) AS trend_score
    FROM counts AS now
    LEFT JOIN counts AS past
        ON past.word = now.word AND now.window_end - past.window_end BETWEEN 1 AND 600000
    GROUP BY now.window_end, now.word, now.word_count
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY trend_score DESC, word))::INT AS place,
    word, word_count, earlier_count, trend_score
FROM scored
QUALIFY place <= 3
