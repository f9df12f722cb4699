SELECT word, window_end, sum(uses)::BIGINT AS word_count, count(*) AS conn_count,
    first(conn_id ORDER BY uses DESC, conn_id) AS top_conn_id, max(uses) AS top_conn_count,
    min(first_ms) AS first_seen
FROM (
    SELECT word, window_end, conn_id, count(*) AS uses, min(arrived_ms) AS first_ms
    FROM feed_words
    GROUP BY ALL
)
GROUP BY word, window_end
