WITH writes AS (
    SELECT *, row_number() OVER (ORDER BY broker_ts, kafka_partition, kafka_offset) AS step
    FROM decoded_orders
    WHERE order_id IS NOT NULL
    UNION ALL BY NAME SELECT *, 0 AS step FROM order_history
)
SELECT order_id, kept.order_number, kept.user_id, kept.product_id, kept.quantity, kept.price, latest.status,
       kept.total, latest.event_ts, latest.kafka_offset, latest.kafka_partition, latest.kafka_topic
FROM (SELECT DISTINCT ON (order_id) * FROM writes ORDER BY order_id, step) kept
JOIN (SELECT DISTINCT ON (order_id) * FROM writes ORDER BY order_id, event_ts DESC NULLS LAST, step) latest
    USING (order_id)
