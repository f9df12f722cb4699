WITH arrivals AS (
    SELECT conn_id, floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms FROM feed_lines
),
paused AS (
    SELECT *,
        arrived_ms - lag(arrived_ms) OVER (PARTITION BY conn_id ORDER BY arrived_ms) AS pause_ms
    FROM arrivals
),
stretches AS (
    SELECT *,
        count(*) FILTER (pause_ms >= 300000) OVER (PARTITION BY conn_id ORDER BY arrived_ms)
            AS stretch
    FROM paused
)
SELECT conn_id, max(arrived_ms) + 300000 AS alert_at, min(arrived_ms) AS active_since,
    count(*) AS line_count
FROM stretches
GROUP BY conn_id, stretch
