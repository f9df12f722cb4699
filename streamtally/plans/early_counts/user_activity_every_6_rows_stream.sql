WITH so_far AS (
    SELECT user_id, hour_end AS window_end, count(*) OVER pane AS event_count,
        count(*) FILTER (behavior = 'buy') OVER pane AS buy_count,
        min(event_sec) OVER pane AS first_sec, event_sec AS last_sec,
        lead(seq) OVER pane IS NULL AS is_last
    FROM timed_events
    WHERE user_id IS NOT NULL
    WINDOW pane AS (PARTITION BY user_id, hour_end ORDER BY event_sec, seq)
)
SELECT user_id, window_end, event_count, closing, buy_count, first_sec, last_sec
FROM (SELECT *, unnest([false, true]) AS closing FROM so_far)
WHERE if(closing, is_last, event_count % 6 = 0)
