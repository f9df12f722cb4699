WITH tracked AS (
    SELECT (floor(epoch_us(ts) / 3600000000)::BIGINT + 1) * 3600000 AS window_end,
        try_cast(props AS JSON) -> '$.k' AS k
    FROM events
    WHERE event_type = 'view' AND ts IS NOT NULL
),
counts AS (
    SELECT window_end, try_cast(k::VARCHAR AS BIGINT) AS item_id, count(*) AS view_count
    FROM tracked
    WHERE json_type(k) IN ('BIGINT', 'UBIGINT') AND item_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        (row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id))::INT
            AS place
    FROM counts
)
SELECT window_end, place, item_id, view_count,
    'time: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S.0') AS heading,
    format('No{}:  item={}  views={}', place, item_id, view_count) AS report_line
FROM ranked
WHERE place <= 3
