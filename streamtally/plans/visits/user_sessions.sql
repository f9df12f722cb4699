SELECT user_id, session_start, session_end, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS view_count, count(DISTINCT item_id) AS item_count
FROM visit_events
GROUP BY ALL
