SELECT seq, user_id, item_id, category_id, behavior, event_sec
FROM timed_events
WHERE newest_ms IS NULL OR newest_ms - event_ms <= 300000
