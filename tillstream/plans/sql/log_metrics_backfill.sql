SELECT window_start, window_end, action, page, max(cnt) AS cnt
FROM metric_history
WHERE window_start::DATE NOT BETWEEN DATE '2026-03-02' AND DATE '2026-04-12'
GROUP BY ALL
UNION ALL
SELECT date_trunc('minute', event_ts), date_trunc('minute', event_ts) + INTERVAL 1 MINUTE, action, page, count(*)
FROM log_history
WHERE event_ts::DATE BETWEEN DATE '2026-03-02' AND DATE '2026-04-12'
GROUP BY ALL
