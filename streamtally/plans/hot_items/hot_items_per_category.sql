SELECT category_id, half_day_end AS window_end,
    (row_number() OVER (
        PARTITION BY category_id, half_day_end ORDER BY count(*) DESC, item_id
    ))::INT AS place,
    item_id, count(*) AS view_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category_id, half_day_end) AS view_share
FROM page_views
WHERE category_id IS NOT NULL
GROUP BY category_id, half_day_end, item_id
QUALIFY place <= 3
