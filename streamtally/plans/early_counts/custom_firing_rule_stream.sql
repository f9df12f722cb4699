WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY item_id, half_day_end ORDER BY event_sec) AS view_count,
        count(*) OVER (PARTITION BY item_id, half_day_end) AS final_count
    FROM page_views
)
SELECT item_id, half_day_end AS window_end, view_count,
    view_count < 8 OR (view_count & (view_count - 1)) <> 0 AS closing,
    if(closing, half_day_end, event_ms) AS fire_at
FROM numbered
WHERE NOT closing OR view_count = final_count
