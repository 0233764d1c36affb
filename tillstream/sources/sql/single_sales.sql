-- Each stored sale once: its row at the lowest broker position.
SELECT *, count(*) OVER (PARTITION BY sale_id) AS copies
FROM sale_history
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY kafka_partition, kafka_offset) = 1
