WITH leaders AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end) AS step
    FROM hourly_places
    WHERE place <= 3
),
streaks AS (
    SELECT *,
        count(*) FILTER (step > 3600000) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
    FROM leaders
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
    count(*) AS hour_count, min(place)::INT AS best_place, sum(view_count)::BIGINT AS view_count
FROM streaks
GROUP BY item_id, streak
