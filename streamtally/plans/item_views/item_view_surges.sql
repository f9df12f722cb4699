SELECT now.item_id, now.window_end, now.view_count,
    coalesce(sum(past.view_count), 0)::BIGINT AS earlier_views
FROM hourly_places AS now
LEFT JOIN hourly_places AS past
    ON past.item_id = now.item_id AND now.window_end - past.window_end BETWEEN 1 AND 86400000
WHERE now.view_count >= 10
GROUP BY now.item_id, now.window_end, now.view_count
HAVING 24 * now.view_count >= 5 * earlier_views
