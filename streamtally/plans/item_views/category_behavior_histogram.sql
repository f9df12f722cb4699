SELECT category_id, hour_end AS window_end, count(*) AS event_count,
    '{"count":' || to_json(histogram(behavior)) || '}' AS payload
FROM timed_events
WHERE category_id IS NOT NULL AND behavior IN ('buy', 'cart', 'fav', 'pv')
GROUP BY ALL
