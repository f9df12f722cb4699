SELECT make_timestamp(event_sec * 1000000)::DATE AS event_day,
    count(*) AS row_count,
    count(*) - count(user_id) AS null_users,
    count(*) - count(item_id) AS null_items,
    count(*) - count(category_id) AS null_categories,
    count(*) - count(*) FILTER (behavior IN ('pv', 'buy', 'cart', 'fav')) AS odd_behaviors,
    count(*) - count(DISTINCT (user_id, item_id, category_id, behavior, event_sec)) AS resent_rows
FROM user_behaviors
GROUP BY event_day
