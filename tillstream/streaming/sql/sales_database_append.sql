SELECT kafka_partition, count(*) AS stored_rows, count(sale_id) AS with_id, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, sum(amount) AS amount, max(event_ts) AS last_event_ts
FROM decoded_sales
GROUP BY ALL
