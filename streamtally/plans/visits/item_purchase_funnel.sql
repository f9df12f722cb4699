WITH dated AS (
    SELECT *, make_timestamp(event_sec * 1000000)::DATE AS event_day
    FROM timed_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
viewed AS (
    SELECT *,
        min(event_sec) FILTER (behavior = 'pv') OVER (PARTITION BY item_id, event_day, user_id)
            AS first_view
    FROM dated
),
wanted AS (
    SELECT *,
        min(event_sec) FILTER (behavior IN ('cart', 'fav') AND event_sec >= first_view)
            OVER (PARTITION BY item_id, event_day, user_id) AS first_interest
    FROM viewed
    WHERE first_view IS NOT NULL
)
SELECT item_id, event_day, count(DISTINCT user_id) AS viewers,
    count(DISTINCT user_id) FILTER (first_interest IS NOT NULL) AS interested,
    count(DISTINCT user_id) FILTER (behavior = 'buy' AND event_sec >= first_interest) AS buyers
FROM wanted
GROUP BY ALL
