SELECT seq, user_id, item_id, event_sec * 1000 AS event_ms,
    strftime(make_timestamp(event_sec * 1000000), '%Y-%m-%d %H:%M:%S') AS event_text
FROM user_behaviors
WHERE behavior = 'pv'
