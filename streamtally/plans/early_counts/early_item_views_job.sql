SELECT seq, item_id, window_end, view_count,
    format('item:{}, count:{},{}', item_id, view_count, window_end) AS message
FROM (
    SELECT seq, item_id, half_day_end AS window_end, row_number() OVER (ORDER BY seq) AS number,
        row_number() OVER (PARTITION BY item_id, half_day_end ORDER BY seq) AS view_count
    FROM csv_events
    WHERE behavior = 'pv' AND clock_ms < half_day_end
)
WHERE number % 6 = 0
