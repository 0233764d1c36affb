SELECT *
FROM (
    SELECT m.kafka_partition, m.kafka_offset, order_id,
           unnest(['order_number', 'user_id', 'product_id', 'quantity', 'price', 'total']) AS column_name,
           unnest([h.order_number, h.user_id::TEXT, h.product_id::TEXT, h.quantity::TEXT, h.price::TEXT,
                   h.total::TEXT]) AS stored_value,
           unnest([m.order_number, m.user_id::TEXT, m.product_id::TEXT, m.quantity::TEXT, m.price::TEXT,
                   m.total::TEXT]) AS sent_value
    FROM decoded_orders m JOIN order_history h USING (order_id)
)
WHERE stored_value IS DISTINCT FROM sent_value
