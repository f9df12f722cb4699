SELECT idle_from, idle_until,
    (ceil(idle_until / 4000) - floor(idle_from / 4000) - 1)::BIGINT AS held_refreshes
FROM (
    SELECT lag(arrived_ms) OVER (ORDER BY arrived_ms) AS idle_from, arrived_ms AS idle_until
    FROM (SELECT floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms FROM feed_lines)
)
WHERE idle_until - idle_from > 4000
