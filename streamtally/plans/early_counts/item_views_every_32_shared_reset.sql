WITH numbered AS (
    SELECT seq, item_id, half_day_end AS window_end, row_number() OVER (ORDER BY seq) AS number,
        row_number() OVER (PARTITION BY item_id, half_day_end ORDER BY seq) AS so_far
    FROM page_views
)
SELECT seq, item_id, window_end,
    so_far - lag(so_far, 1, 0) OVER (PARTITION BY item_id, window_end ORDER BY seq) AS view_count
FROM numbered
WHERE number % 32 = 0
