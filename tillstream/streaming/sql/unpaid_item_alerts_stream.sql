WITH usable AS (
    SELECT * FROM decoded_orders WHERE order_number IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
), items AS (
    SELECT order_number, product_id, min(event_ts) AS created_ts, created_ts + INTERVAL 1 HOUR AS deadline
    FROM usable
    WHERE status = 'created'
    GROUP BY order_number, product_id
)
SELECT *
FROM items i
WHERE deadline < (SELECT max(event_ts) - INTERVAL 5 MINUTE FROM usable)
  AND NOT EXISTS (
      SELECT 1 FROM usable e
      WHERE e.order_number = i.order_number AND e.product_id = i.product_id
        AND e.status IN ('paid', 'cancelled') AND e.event_ts <= i.deadline)
