SELECT user_id, session_start, fire_at, fire_at = session_end AS closing, count(*) AS event_count
FROM (
    SELECT *,
        unnest(list_append(
            range((floor(event_sec / 600)::BIGINT + 1) * 600000, session_end, 600000), session_end
        )) AS fire_at
    FROM visit_events
)
GROUP BY ALL
