WITH numbered AS (
    SELECT item_id, half_day_end AS window_end, event_ms + 2000 AS fire_at,
        row_number() OVER pane AS number,
        count(*) OVER (pane RANGE BETWEEN UNBOUNDED PRECEDING AND 2000 FOLLOWING) AS view_count
    FROM page_views
    WINDOW pane AS (PARTITION BY item_id, half_day_end ORDER BY event_ms)
)
SELECT DISTINCT item_id, window_end, fire_at, view_count
FROM numbered
WHERE number % 6 = 0 AND fire_at < window_end
