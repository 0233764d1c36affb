SELECT topic, kafka_partition, lag(kafka_offset) OVER in_order + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - lag(kafka_offset) OVER in_order - 1 AS missing, lag(broker_ts) OVER in_order AS before_ts,
       broker_ts AS after_ts
FROM all_messages
WINDOW in_order AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing > 0
