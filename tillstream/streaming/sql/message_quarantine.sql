WITH decoded AS (
    SELECT 'sales' AS topic, kafka_partition, kafka_offset, sale_id AS id,
           to_json({sale_id: sale_id, user_id: user_id, product_id: product_id, amount: amount,
                    "timestamp": event_ts}) AS fields
    FROM decoded_sales
    UNION ALL
    SELECT 'orders', kafka_partition, kafka_offset, order_id,
           to_json({order_id: order_id, order_number: order_number, user_id: user_id, product_id: product_id,
                    quantity: quantity, price: price, status: status, total: total, "timestamp": event_ts})
    FROM decoded_orders
    UNION ALL
    SELECT 'logs', kafka_partition, kafka_offset, log_id,
           to_json({log_id: log_id, user_id: user_id, action: action, page: page, "timestamp": event_ts})
    FROM decoded_logs
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_bool_or([(fields ->> name) IS NULL AND (doc ->> name) IS NOT NULL
                               FOR name IN json_keys(fields)]) THEN 'bad_field'
            WHEN id IS NULL THEN 'no_id' END AS reason,
       payload
FROM all_messages JOIN decoded USING (topic, kafka_partition, kafka_offset)
WHERE reason IS NOT NULL
