SELECT user_id, item_id, category_id, behavior, event_sec FROM csv_events
