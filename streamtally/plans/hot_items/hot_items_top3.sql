SELECT window_end, place::INT AS place, item_id, view_count FROM hourly_places WHERE place <= 3
