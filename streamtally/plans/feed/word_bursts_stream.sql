WITH paused AS (
    SELECT *, arrived_ms - lag(arrived_ms) OVER (PARTITION BY word ORDER BY arrived_ms) AS pause_ms
    FROM feed_words
),
runs AS (
    SELECT *, count(*) FILTER (pause_ms > 4000) OVER (PARTITION BY word ORDER BY arrived_ms) AS run
    FROM paused
)
SELECT word, min(arrived_ms) AS burst_start, max(arrived_ms) AS burst_last, count(*) AS word_count
FROM runs
GROUP BY word, run
HAVING count(*) >= 6
