WITH counted AS (
    SELECT seq, hour_end AS window_end, item_id,
        row_number() OVER (PARTITION BY hour_end, item_id ORDER BY seq) AS view_count
    FROM page_views
),
records AS (
    SELECT *
    FROM counted
    QUALIFY view_count > coalesce(max(view_count) OVER (
        PARTITION BY window_end ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT *, lag(item_id) OVER (PARTITION BY window_end ORDER BY seq) AS previous_item_id
FROM records
QUALIFY item_id IS DISTINCT FROM previous_item_id
