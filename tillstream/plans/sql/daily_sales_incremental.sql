SELECT event_ts::DATE AS sale_date, product_id, count(*) AS sale_count, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount), 0) AS revenue, bool_or(bool_or(is_new)) OVER (PARTITION BY sale_date) AS recomputed
FROM (
    SELECT *, false AS is_new FROM single_sales
    UNION ALL BY NAME
    SELECT *, true AS is_new
    FROM decoded_sales ANTI JOIN sale_history USING (sale_id)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY kafka_partition, kafka_offset) = 1
)
WHERE event_ts IS NOT NULL
GROUP BY sale_date, product_id
