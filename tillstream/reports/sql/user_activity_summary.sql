SELECT user_id, count(is_log) AS log_events, count(*) FILTER (action = 'payment') AS payments,
       count(sale_id) AS sale_count, coalesce(sum(amount), 0) AS revenue,
       count(DISTINCT order_number) AS order_count, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM (
    SELECT DISTINCT *, true AS is_log FROM log_history
    UNION ALL BY NAME SELECT * FROM single_sales
    UNION ALL BY NAME SELECT * FROM order_history
)
WHERE user_id IS NOT NULL
GROUP BY ALL
