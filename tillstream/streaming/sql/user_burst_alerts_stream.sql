SELECT user_id, date_trunc('minute', event_ts) AS window_start, count(DISTINCT log_id) AS events
FROM decoded_logs
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT log_id) >= 20
