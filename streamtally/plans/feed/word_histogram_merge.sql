SELECT hour_end AS window_end, word, count(*) AS word_count,
    count(DISTINCT (conn_id, minute_end)) AS histogram_count
FROM (
    SELECT word, conn_id, window_end AS minute_end,
        (floor(arrived_ms / 3600000)::BIGINT + 1) * 3600000 AS hour_end
    FROM feed_words
)
GROUP BY ALL
