SELECT from_page, page AS to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, avg(stay) / 1e6 AS mean_seconds
FROM (
    SELECT *, lag(page) OVER in_order AS from_page, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_order) AS stay
    FROM (SELECT DISTINCT * FROM log_history WHERE user_id IS NOT NULL AND page IS NOT NULL AND event_ts IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, log_id NULLS FIRST, page)
)
WHERE stay <= 30 * 60e6
GROUP BY from_page, page
