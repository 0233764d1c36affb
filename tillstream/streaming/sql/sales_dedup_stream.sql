SELECT * EXCLUDE (broker_ts)
FROM decoded_sales
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY broker_ts, kafka_partition, kafka_offset) = 1
