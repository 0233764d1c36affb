SELECT p.kafka_partition, p.kafka_offset, p.user_id, p.event_ts AS payment_ts,
       count(s.kafka_offset) AS sale_count, coalesce(sum(s.amount), 0) AS amount
FROM decoded_logs p
LEFT JOIN decoded_sales s
    ON s.user_id = p.user_id AND s.event_ts BETWEEN p.event_ts AND p.event_ts + INTERVAL 5 MINUTE
WHERE p.action = 'payment' AND p.user_id IS NOT NULL AND p.event_ts IS NOT NULL
GROUP BY ALL
