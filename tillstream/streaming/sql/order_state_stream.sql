WITH items AS (
    SELECT *
    FROM (SELECT * FROM order_history UNION ALL BY NAME SELECT * FROM decoded_orders)
    WHERE order_number IS NOT NULL AND product_id IS NOT NULL AND status IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, product_id ORDER BY event_ts DESC, status DESC) = 1
)
SELECT order_number, count(*) AS item_count,
       count(*) FILTER (status IN ('delivered', 'cancelled', 'refunded', 'lost')) AS final_items,
       item_count = final_items AS complete, max(event_ts) AS last_event_ts
FROM items
GROUP BY order_number
