SELECT hour_end AS window_end, fire_at,
    (row_number() OVER (PARTITION BY fire_at ORDER BY count(*) DESC, item_id))::INT AS place,
    item_id, count(*) AS view_count
FROM (SELECT *, unnest(range(hour_end, event_ms, -300000)) AS fire_at FROM page_views)
GROUP BY hour_end, fire_at, item_id
QUALIFY place <= 3
