WITH numbered AS (
    SELECT seq, item_id, half_day_end AS window_end,
        row_number() OVER (ORDER BY seq) % 32 = 0 AS fires,
        row_number() OVER (PARTITION BY item_id, half_day_end ORDER BY seq) AS so_far,
        count(*) OVER (PARTITION BY item_id, half_day_end) AS final_count
    FROM csv_events
    WHERE behavior = 'pv' AND clock_ms < half_day_end
)
SELECT if(fires, seq, NULL) AS seq, item_id, window_end,
    so_far - lag(so_far, 1, 0) OVER (PARTITION BY item_id, window_end ORDER BY so_far) AS view_count
FROM numbered
WHERE fires OR so_far = final_count
