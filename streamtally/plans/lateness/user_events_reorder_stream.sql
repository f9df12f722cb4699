SELECT seq, user_id, event_sec, row_number() OVER trail AS step_no,
    event_sec - lag(event_sec) OVER trail AS gap_sec
FROM timed_events
WHERE user_id IS NOT NULL AND (newest_ms IS NULL OR newest_ms - event_ms <= 300000)
WINDOW trail AS (PARTITION BY user_id ORDER BY event_sec, seq)
