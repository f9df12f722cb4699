SELECT user_id, session_start, session_end, count(*) AS event_count,
    '{"count":' || coalesce(
        to_json(histogram(behavior) FILTER (behavior IN ('buy', 'cart', 'fav', 'pv'))), '{}'
    ) || '}' AS payload
FROM visit_events
GROUP BY ALL
