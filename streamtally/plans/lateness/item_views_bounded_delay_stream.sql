SELECT item_id, hour_end AS window_end, count(*) AS view_count
FROM page_views
WHERE newest_ms IS NULL OR newest_ms < hour_end + 300000
GROUP BY ALL
