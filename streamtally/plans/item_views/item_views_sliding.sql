SELECT item_id, window_end, view_count FROM sliding_views
