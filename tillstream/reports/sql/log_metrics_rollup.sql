SELECT grain, period_start, grouping(action) = 1 AS all_actions, grouping(page) = 1 AS all_pages, action, page,
       count(*) AS cnt
FROM (
    SELECT 'hour' AS grain, date_trunc('hour', event_ts) AS period_start, action, page FROM log_history
    UNION ALL SELECT 'day', date_trunc('day', event_ts), action, page FROM log_history
)
WHERE period_start IS NOT NULL
GROUP BY grain, period_start, CUBE (action, page)
