WITH at_close AS (
    SELECT item_id, hour_end AS window_end, count(*) AS on_time
    FROM page_views
    WHERE newest_ms IS NULL OR newest_ms < hour_end
    GROUP BY ALL
),
late AS (
    SELECT item_id, hour_end AS window_end, seq,
        row_number() OVER (PARTITION BY item_id, hour_end ORDER BY seq) AS revision
    FROM page_views
    WHERE newest_ms >= hour_end AND newest_ms < hour_end + 3600000
)
SELECT item_id, window_end, revision, coalesce(on_time, 0) + revision AS view_count, seq AS late_seq
FROM late LEFT JOIN at_close USING (item_id, window_end)
UNION ALL
SELECT item_id, window_end, 0, on_time, NULL FROM at_close
