WITH paused AS (
    SELECT *,
        event_sec - lag(event_sec) OVER (PARTITION BY item_id ORDER BY event_sec, seq) AS pause_sec
    FROM page_views
),
stretches AS (
    SELECT *,
        count(*) FILTER (pause_sec > 3600) OVER (PARTITION BY item_id ORDER BY event_sec, seq)
            AS stretch
    FROM paused
)
SELECT seq, item_id,
    row_number() OVER (PARTITION BY item_id, stretch ORDER BY event_sec, seq) AS running_views
FROM stretches
