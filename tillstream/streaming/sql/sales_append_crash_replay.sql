SELECT *, count(*) AS copies
FROM (
    SELECT * FROM sale_history
    UNION ALL
    SELECT * EXCLUDE (broker_ts) FROM decoded_sales ANTI JOIN sale_history USING (kafka_partition, kafka_offset)
)
GROUP BY ALL
