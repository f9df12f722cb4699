WITH closings AS (
    SELECT hours.hour_end, min(seq) AS closed_by_seq, arg_min(event_ms, seq) - 1 AS watermark_ms
    FROM (SELECT DISTINCT hour_end FROM timed_events) AS hours
    LEFT JOIN timed_events ON event_ms >= hours.hour_end
    GROUP BY hours.hour_end
)
SELECT hour_end AS window_end, closed_by_seq, watermark_ms,
    count(*) - count(*) FILTER (seq > closed_by_seq) AS on_time_rows,
    count(*) FILTER (seq > closed_by_seq) AS late_rows
FROM closings JOIN timed_events USING (hour_end)
GROUP BY hour_end, closed_by_seq, watermark_ms
