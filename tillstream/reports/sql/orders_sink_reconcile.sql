WITH reached AS (SELECT kafka_partition, max(kafka_offset) AS stored_up_to FROM order_history GROUP BY ALL),
kept AS (SELECT h.*, m.broker_ts FROM order_history h LEFT JOIN order_messages m USING (kafka_partition, kafka_offset)),
judged AS (
    SELECT sent.kafka_partition, stored_up_to,
           CASE WHEN stored_up_to IS NULL OR sent.kafka_offset > stored_up_to THEN 'waiting'
                WHEN sent.order_id IS NULL THEN 'without_id'
                WHEN kept.order_id IS NULL THEN 'lost'
                WHEN kept.kafka_partition = sent.kafka_partition AND kept.kafka_offset = sent.kafka_offset
                     THEN 'applied'
                WHEN (kept.broker_ts IS NULL OR (sent.broker_ts, sent.kafka_partition, sent.kafka_offset)
                                              > (kept.broker_ts, kept.kafka_partition, kept.kafka_offset))
                     AND sent.event_ts > coalesce(kept.event_ts, '-infinity') THEN 'lost_update'
                ELSE 'other_version' END AS fate
    FROM decoded_orders sent
    LEFT JOIN kept ON kept.order_id = sent.order_id
    LEFT JOIN reached ON reached.kafka_partition = sent.kafka_partition
)
SELECT kafka_partition, stored_up_to,
       count(*) FILTER (fate = 'applied') AS applied,
       count(*) FILTER (fate = 'other_version') AS other_version,
       count(*) FILTER (fate = 'without_id') AS without_id,
       count(*) FILTER (fate = 'lost') AS lost,
       count(*) FILTER (fate = 'lost_update') AS lost_update,
       count(*) FILTER (fate = 'waiting') AS waiting
FROM judged
GROUP BY ALL
