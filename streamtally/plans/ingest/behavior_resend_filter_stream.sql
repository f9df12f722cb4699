SELECT *
FROM user_behaviors
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id, category_id, behavior, event_sec ORDER BY seq
) = 1
