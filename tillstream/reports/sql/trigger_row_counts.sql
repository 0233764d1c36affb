SELECT topic, slot_start, count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       max(in_partition) AS busiest_partition_messages
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, broker_ts) AS slot_start,
           count(*) OVER (PARTITION BY topic, slot_start, kafka_partition) AS in_partition
    FROM all_messages
)
GROUP BY ALL
