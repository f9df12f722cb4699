WITH sightings AS (
    SELECT DISTINCT word, window_end,
        window_end = min(window_end) OVER (PARTITION BY word) AS is_new
    FROM feed_words
),
windows AS (
    SELECT window_end, count(*) AS distinct_words, count(*) FILTER (is_new) AS new_words
    FROM sightings
    GROUP BY window_end
)
SELECT *, (sum(new_words) OVER (ORDER BY window_end))::BIGINT AS vocabulary_size FROM windows
