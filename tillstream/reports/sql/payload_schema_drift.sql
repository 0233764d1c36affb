SELECT topic, key AS member_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_kind,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       key IN ('user_id', 'timestamp') OR CASE topic
           WHEN 'sales' THEN key IN ('sale_id', 'product_id', 'amount')
           WHEN 'orders' THEN key IN ('order_id', 'order_number', 'product_id', 'quantity', 'price', 'status', 'total')
           ELSE key IN ('log_id', 'action', 'page') END AS declared
FROM all_messages, json_each(doc)
GROUP BY ALL
