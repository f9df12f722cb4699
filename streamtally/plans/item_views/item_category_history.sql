SELECT item_id, period_no, category_id, count(*) AS event_count, min(event_ms) AS valid_from,
    lead(min(event_ms)) OVER (PARTITION BY item_id ORDER BY period_no) AS valid_to
FROM (
    SELECT *,
        count(*) FILTER (category_id IS DISTINCT FROM previous)
            OVER (PARTITION BY item_id ORDER BY event_sec, seq) AS period_no
    FROM (
        SELECT *, lag(category_id) OVER (PARTITION BY item_id ORDER BY event_sec, seq) AS previous
        FROM timed_events
        WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    )
)
GROUP BY item_id, period_no, category_id
