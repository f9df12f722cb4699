SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id))::INT AS place,
    item_id, view_count
FROM sliding_views
QUALIFY place <= 3
