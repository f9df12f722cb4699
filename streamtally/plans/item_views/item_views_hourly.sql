SELECT item_id, window_end, view_count, format('itemId:{}, count:{}', item_id, view_count) AS label
FROM hourly_places
