SELECT item_id, hour_end AS window_end, count(*) AS view_count
FROM csv_events
WHERE behavior = 'pv' AND clock_ms < hour_end
GROUP BY ALL
