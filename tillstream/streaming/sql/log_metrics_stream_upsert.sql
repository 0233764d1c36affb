SELECT window_start, window_end, action, page, coalesce(sum(counted), max(cnt))::BIGINT AS cnt
FROM (
    SELECT * FROM metric_history
    UNION ALL BY NAME
    SELECT date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           action, page, 1 AS counted
    FROM decoded_logs
    WHERE event_ts IS NOT NULL
)
GROUP BY ALL
