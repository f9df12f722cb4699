SELECT category_id, half_day_end AS window_end, (number + 31) // 32 AS chunk_no,
    count(*) AS view_count, min(event_sec) AS first_sec, max(event_sec) AS last_sec,
    arg_max(seq, number) AS last_seq
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY category_id, half_day_end ORDER BY event_sec, seq) AS number
    FROM page_views
    WHERE category_id IS NOT NULL
)
GROUP BY ALL
