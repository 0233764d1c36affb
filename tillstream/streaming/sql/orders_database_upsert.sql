WITH writes AS (
    SELECT *, broker_ts >= TIMESTAMPTZ '2026-04-15 00:00:00+00' AS batch
    FROM decoded_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, batch ORDER BY event_ts DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT order_id, kept.order_number, kept.user_id, kept.product_id, kept.quantity, kept.price, latest.status,
       kept.total, latest.event_ts, latest.kafka_offset, latest.kafka_partition, latest.kafka_topic
FROM (SELECT DISTINCT ON (order_id) * FROM writes ORDER BY order_id, batch) kept
JOIN (SELECT DISTINCT ON (order_id) * FROM writes ORDER BY order_id, batch DESC) latest USING (order_id)
