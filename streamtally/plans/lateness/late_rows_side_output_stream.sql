SELECT seq, user_id, item_id, category_id, behavior, event_sec, hour_end AS window_end,
    newest_ms - 1 AS watermark_ms
FROM timed_events
WHERE newest_ms >= hour_end
