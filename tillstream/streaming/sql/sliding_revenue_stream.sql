SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS sale_count,
       coalesce(sum(amount), 0) AS revenue, max(amount) AS max_amount
FROM (
    SELECT amount, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT sale_id, user_id, product_id, amount, event_ts FROM decoded_sales)
    WHERE sale_id IS NOT NULL AND event_ts IS NOT NULL
)
GROUP BY window_start
