-- The products created under each order number.
SELECT DISTINCT order_number, product_id
FROM order_history
WHERE status = 'created' AND order_number IS NOT NULL AND product_id IS NOT NULL
