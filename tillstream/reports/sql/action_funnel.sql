WITH RECURSIVE steps AS (
    SELECT user_id, event_ts::DATE AS funnel_date, event_ts,
           list_position(['page_view', 'add_to_cart', 'checkout', 'payment'], action) AS step
    FROM log_history
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), reached(user_id, funnel_date, done, done_ts) AS (
    SELECT user_id, funnel_date, step, min(event_ts) FROM steps WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT user_id, funnel_date, step, min(event_ts)
    FROM reached JOIN steps USING (user_id, funnel_date)
    WHERE step = done + 1 AND event_ts > done_ts
    GROUP BY ALL
)
SELECT funnel_date, count(*) FILTER (done = 1) AS viewed, count(*) FILTER (done = 2) AS carted,
       count(*) FILTER (done = 3) AS checked_out, count(*) FILTER (done = 4) AS paid
FROM reached
GROUP BY ALL
