WITH marked AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_order) > 30 * 60e6 AS paused
    FROM decoded_logs
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts)
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (action = 'payment') AS payments
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM marked)
GROUP BY user_id, visit
