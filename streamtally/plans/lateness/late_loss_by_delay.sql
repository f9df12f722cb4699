SELECT delay_sec, (SELECT count(*) FROM page_views) AS total_views, count(seq) AS lost_views,
    count(DISTINCT (item_id, hour_end)) FILTER (seq IS NOT NULL) AS affected_counts
FROM (SELECT unnest([0, 10, 60, 300, 3600, 43200]) AS delay_sec)
LEFT JOIN page_views ON newest_ms - hour_end >= delay_sec * 1000
GROUP BY delay_sec
