SELECT file_name, sum(copies)::BIGINT AS delivered, sum(copies - 1)::BIGINT AS redelivered,
    count(*) FILTER (fate IS NULL) AS invalid, count(*) FILTER (fate = 'resent') AS resent,
    count(*) FILTER (fate = 'late') AS late, count(*) FILTER (fate = 'accepted') AS accepted
FROM (SELECT seq, file_name, count(*) AS copies FROM behavior_csv_lines GROUP BY ALL)
LEFT JOIN (
    SELECT seq,
        CASE
            WHEN seq > min(seq) OVER same_event THEN 'resent'
            WHEN clock_ms >= hour_end THEN 'late'
            ELSE 'accepted'
        END AS fate
    FROM csv_events
    WINDOW same_event AS (PARTITION BY user_id, item_id, category_id, behavior, event_sec)
) USING (seq)
GROUP BY file_name
