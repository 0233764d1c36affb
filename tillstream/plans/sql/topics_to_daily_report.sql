WITH firsts AS (
    SELECT *
    FROM (
        SELECT 'sales' AS topic, sale_id AS id, * FROM decoded_sales
        UNION ALL BY NAME SELECT 'orders' AS topic, order_id AS id, * FROM decoded_orders
        UNION ALL BY NAME SELECT 'logs' AS topic, log_id AS id, * FROM decoded_logs
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY broker_ts, kafka_partition, kafka_offset) = 1
)
SELECT event_ts::DATE AS report_date, count(log_id) AS log_events, count(sale_id) AS sale_count,
       coalesce(sum(amount), 0) AS revenue,
       count(DISTINCT order_number) FILTER (status = 'created') AS orders_created,
       count(DISTINCT user_id) AS active_users
FROM firsts
WHERE event_ts IS NOT NULL
GROUP BY ALL
