SELECT item_id, window_hours,
    ceil(hour_end / (window_hours * 3600000))::BIGINT * window_hours * 3600000 AS window_end,
    sum(views)::BIGINT AS view_count, count(*)::INT AS active_hours, max(views) AS peak_views,
    first(hour_end ORDER BY views DESC, hour_end) AS peak_hour_end
FROM (
    SELECT item_id, window_end AS hour_end, view_count AS views, unnest([12, 24]) AS window_hours
    FROM hourly_places
)
GROUP BY ALL
