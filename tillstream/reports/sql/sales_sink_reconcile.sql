SELECT kafka_partition, stored_up_to, count(*) FILTER (copies = 1) AS stored_once,
       count(*) FILTER (copies > 1) AS doubled,
       count(*) FILTER (copies IS NULL AND kafka_offset < stored_up_to) AS lost,
       count(*) - stored_once - doubled - lost AS waiting
FROM sale_messages
LEFT JOIN (SELECT kafka_partition, kafka_offset, count(*) AS copies FROM sale_history GROUP BY ALL)
    USING (kafka_partition, kafka_offset)
LEFT JOIN (SELECT kafka_partition, max(kafka_offset) AS stored_up_to FROM sale_history GROUP BY ALL)
    USING (kafka_partition)
GROUP BY kafka_partition, stored_up_to
