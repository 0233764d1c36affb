-- The order events that name an item, a status and a time, each with its item's status before it.
SELECT *,
       lag(status) OVER (PARTITION BY order_number, product_id ORDER BY event_ts, order_id) AS previous_status,
       count(*) FILTER (status = 'created') OVER (PARTITION BY order_number, product_id) > 1 AS ambiguous
FROM order_history
WHERE order_number IS NOT NULL AND product_id IS NOT NULL AND status IS NOT NULL AND event_ts IS NOT NULL
