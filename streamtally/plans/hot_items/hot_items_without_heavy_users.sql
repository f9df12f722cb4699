WITH judged AS (
    SELECT *, user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id, hour_end) > 100 AS heavy
    FROM page_views
),
counts AS (
    SELECT hour_end AS window_end, item_id, count(*) FILTER (NOT heavy) AS view_count,
        count(*) FILTER (heavy) AS removed_views
    FROM judged
    GROUP BY ALL
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id))::INT AS place,
    item_id, view_count, removed_views
FROM counts
WHERE view_count > 0
QUALIFY place <= 3
