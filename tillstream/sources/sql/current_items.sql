-- Each order item's latest event.
SELECT order_number, product_id, order_id, status, event_ts,
       coalesce(status IN ('delivered', 'cancelled', 'refunded', 'lost'), false) AS is_final,
       count(*) OVER item AS events,
       count(*) FILTER (status = 'created') OVER item > 1 AS ambiguous
FROM order_history
WHERE order_number IS NOT NULL AND product_id IS NOT NULL
WINDOW item AS (PARTITION BY order_number, product_id)
QUALIFY row_number() OVER (item ORDER BY event_ts DESC NULLS LAST, order_id DESC) = 1
