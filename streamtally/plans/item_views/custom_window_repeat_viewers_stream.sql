SELECT item_id, window_end, user_id, user_views, times[2] - times[1] AS return_sec,
    count(user_id) OVER (pane ORDER BY times[1], user_id) AS viewer_no,
    (sum(user_views) OVER pane)::BIGINT AS window_views
FROM (
    SELECT item_id, hour_end AS window_end, user_id, count(*) AS user_views,
        list(event_sec ORDER BY event_sec) AS times
    FROM page_views
    GROUP BY ALL
)
WINDOW pane AS (PARTITION BY item_id, window_end)
QUALIFY user_id IS NOT NULL AND user_views > 1
