SELECT seq,
    CASE
        WHEN item_id IS NULL OR event_sec IS NULL THEN 'incomplete'
        WHEN behavior = 'pv' THEN 'views'
        WHEN behavior = 'buy' THEN 'purchases'
        WHEN behavior IN ('cart', 'fav') THEN 'interest'
        ELSE 'other'
    END AS route
FROM user_behaviors
