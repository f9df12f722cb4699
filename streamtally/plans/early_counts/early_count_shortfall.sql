WITH numbered AS (
    SELECT item_id, half_day_end AS window_end, row_number() OVER (ORDER BY seq) AS number,
        row_number() OVER (PARTITION BY item_id, half_day_end ORDER BY seq) AS so_far
    FROM page_views
    WHERE newest_ms IS NULL OR newest_ms < half_day_end
)
SELECT item_id, window_end, coalesce(max(so_far) FILTER (number % 6 = 0), 0) AS reported_views,
    count(*) AS final_views, final_views - reported_views AS missing_views
FROM numbered
GROUP BY item_id, window_end
HAVING missing_views > 0
