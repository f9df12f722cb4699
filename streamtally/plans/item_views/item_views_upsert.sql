SELECT item_id, hour_end AS window_end, count(*) AS view_count, max(seq) AS last_seq
FROM page_views
GROUP BY ALL
