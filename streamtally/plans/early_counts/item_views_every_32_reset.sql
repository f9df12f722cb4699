SELECT item_id, half_day_end AS window_end, row_number() OVER pane // 32 AS chunk_no, seq,
    count(*) OVER chunk AS view_count, min(event_ms) OVER chunk AS first_ms,
    max(event_ms) OVER chunk AS last_ms
FROM page_views
WINDOW pane AS (PARTITION BY item_id, half_day_end ORDER BY seq),
    chunk AS (pane ROWS 31 PRECEDING)
QUALIFY row_number() OVER pane % 32 = 0
