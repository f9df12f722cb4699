SELECT seq, item_id, half_day_end AS window_end,
    row_number() OVER (PARTITION BY item_id, half_day_end ORDER BY seq) AS view_count
FROM page_views
QUALIFY view_count % 6 = 0
