WITH sent AS (
    SELECT 'sales' AS topic, sale_id AS id, json_array(user_id, product_id, amount, event_ts) AS content,
           kafka_partition, broker_ts
    FROM decoded_sales
    UNION ALL
    SELECT 'orders', order_id, json_array(order_number, user_id, product_id, quantity, price, status, total, event_ts),
           kafka_partition, broker_ts
    FROM decoded_orders
    UNION ALL
    SELECT 'logs', log_id, json_array(user_id, action, page, event_ts), kafka_partition, broker_ts
    FROM decoded_logs
), ids AS (
    SELECT topic, count(*) AS messages, count(DISTINCT content) AS contents,
           count(DISTINCT kafka_partition) AS partitions, epoch_us(max(broker_ts)) - epoch_us(min(broker_ts)) AS delay
    FROM sent
    WHERE id IS NOT NULL
    GROUP BY topic, id
)
SELECT topic, sum(messages)::BIGINT AS messages, count(*) AS ids, count(*) FILTER (messages > 1) AS resent_ids,
       count(*) FILTER (contents > 1) AS changed_ids, count(*) FILTER (partitions > 1) AS cross_partition_ids,
       max(delay) AS max_resend_micros
FROM ids
GROUP BY topic
