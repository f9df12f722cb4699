SELECT item_id, hour_end AS window_end, count(*) AS view_count,
    quantile_disc(gap_sec, 0.5) AS median_gap_sec, max(gap_sec) AS max_gap_sec
FROM (
    SELECT *,
        event_sec - lag(event_sec) OVER (PARTITION BY item_id, hour_end ORDER BY event_sec)
            AS gap_sec
    FROM page_views
)
GROUP BY ALL
HAVING count(*) >= 2
