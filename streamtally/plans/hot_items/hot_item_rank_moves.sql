SELECT now.window_end, now.place::INT AS place, now.item_id, now.view_count,
    past.place AS previous_place, coalesce(past.view_count, 0) AS previous_views
FROM hourly_places AS now
LEFT JOIN hourly_places AS past
    ON past.item_id = now.item_id AND past.window_end = now.window_end - 3600000
WHERE now.place <= 3
