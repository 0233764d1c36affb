SELECT order_number, count(DISTINCT user_id) AS users, count(DISTINCT total) AS totals, count(*) AS events,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM order_history
WHERE order_number IS NOT NULL
GROUP BY ALL
HAVING users > 1 OR totals > 1
