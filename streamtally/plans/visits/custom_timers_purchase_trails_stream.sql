SELECT bought.seq, bought.user_id, bought.item_id, bought.event_ms + 1800000 AS fire_at,
    coalesce(list(seen.item_id ORDER BY seen.event_sec, seen.seq) FILTER (
        seen.seq IS NOT NULL AND (seen.event_sec, seen.seq) < (bought.event_sec, bought.seq)
    ), []) AS items_before,
    coalesce(list(seen.item_id ORDER BY seen.event_sec, seen.seq) FILTER (
        seen.seq IS NOT NULL AND (seen.event_sec, seen.seq) > (bought.event_sec, bought.seq)
    ), []) AS items_after
FROM timed_events bought
LEFT JOIN page_views seen ON seen.user_id = bought.user_id
    AND seen.event_sec BETWEEN bought.event_sec - 1800 AND bought.event_sec + 1800
WHERE bought.behavior = 'buy' AND bought.user_id IS NOT NULL AND bought.item_id IS NOT NULL
GROUP BY bought.seq, bought.user_id, bought.item_id, bought.event_ms
