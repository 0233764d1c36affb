SELECT order_number, product_id, (row_number() OVER item)::INTEGER AS version, status, event_ts AS valid_from,
       lead(event_ts) OVER item AS valid_to
FROM item_events
WHERE status IS DISTINCT FROM previous_status
WINDOW item AS (PARTITION BY order_number, product_id ORDER BY event_ts, order_id)
