WITH marked AS (
    SELECT *, row_number() OVER in_order AS step,
           epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_order) > 30 * 60e6 AS paused
    FROM (SELECT DISTINCT * FROM log_history WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, log_id NULLS FIRST, page NULLS FIRST)
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       first(page ORDER BY step) AS entry_page, last(page ORDER BY step) AS exit_page,
       count(*) FILTER (action = 'payment') > 0 AS paid
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY step) AS visit FROM marked)
GROUP BY user_id, visit
