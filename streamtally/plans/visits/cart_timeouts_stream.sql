SELECT seq, user_id, item_id, event_ms + 3600000 AS alert_at
FROM timed_events AS cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM user_behaviors AS buy
    WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.event_sec - cart.event_sec BETWEEN 0 AND 3600
)
