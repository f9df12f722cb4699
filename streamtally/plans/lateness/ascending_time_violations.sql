SELECT seq, event_sec, newest_ms // 1000 AS newest_sec, newest_sec - event_sec AS lag_sec
FROM timed_events
WHERE event_ms < newest_ms
