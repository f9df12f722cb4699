SELECT cohort_day, (active_day - cohort_day)::INT AS day_offset, count(*) AS active_users,
    first(count(*)) OVER (PARTITION BY cohort_day ORDER BY active_day) AS cohort_users,
    active_users / cohort_users AS retention
FROM (
    SELECT active_day, min(active_day) OVER (PARTITION BY user_id) AS cohort_day
    FROM (
        SELECT DISTINCT user_id, DATE '1970-01-01' + floor(event_sec / 86400)::INT AS active_day
        FROM timed_events
        WHERE user_id IS NOT NULL
    )
)
GROUP BY cohort_day, active_day
