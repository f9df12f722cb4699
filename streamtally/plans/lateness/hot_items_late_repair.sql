WITH published AS (
    SELECT hour_end AS window_end, item_id AS old_item_id, count(*) AS old_views,
        row_number() OVER (PARTITION BY hour_end ORDER BY count(*) DESC, item_id) AS place
    FROM page_views
    WHERE newest_ms IS NULL OR newest_ms < hour_end
    GROUP BY hour_end, item_id
)
SELECT window_end, place::INT AS place, old_item_id, old_views, item_id AS new_item_id,
    view_count AS new_views
FROM hourly_places LEFT JOIN published USING (window_end, place)
WHERE place <= 3 AND (old_item_id IS DISTINCT FROM item_id OR old_views IS DISTINCT FROM view_count)
