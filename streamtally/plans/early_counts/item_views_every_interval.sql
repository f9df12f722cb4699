SELECT item_id, half_day_end AS window_end, fire_at, count(*) AS view_count
FROM (SELECT *, unnest(range(half_day_end, event_ms, -3600000)) AS fire_at FROM page_views)
GROUP BY ALL
