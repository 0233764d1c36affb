WITH active AS (
    SELECT DISTINCT user_id, event_ts::DATE AS day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (
        SELECT user_id, event_ts FROM log_history
        UNION ALL SELECT user_id, event_ts FROM sale_history
        UNION ALL SELECT user_id, event_ts FROM order_history WHERE status = 'created'
    )
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM active) JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
