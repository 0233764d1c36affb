SELECT row_number() OVER (ORDER BY sum(amount) DESC, product_id)::INTEGER AS place, product_id,
       count(*) AS sale_count, sum(amount) AS revenue
FROM (
    SELECT DISTINCT * FROM sale_history
    UNION ALL
    SELECT * EXCLUDE (broker_ts) FROM decoded_sales ANTI JOIN sale_history USING (kafka_partition, kafka_offset)
)
WHERE product_id IS NOT NULL AND amount IS NOT NULL
GROUP BY product_id
QUALIFY place <= 20
