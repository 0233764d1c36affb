-- The messages of the orders topic with their declared fields.
SELECT doc ->> '$.order_id' AS order_id,
       doc ->> '$.order_number' AS order_number,
       CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.product_id' AS BIGINT) END AS product_id,
       CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.quantity' AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(doc ->> '$.price', '[-+.eE0-9]+')
            THEN TRY_CAST(doc ->> '$.price' AS DECIMAL(10, 2)) END AS price,
       doc ->> '$.status' AS status,
       CASE WHEN regexp_full_match(doc ->> '$.total', '[-+.eE0-9]+')
            THEN TRY_CAST(doc ->> '$.total' AS DECIMAL(10, 2)) END AS total,
       event_ts, kafka_offset, kafka_partition, kafka_topic, broker_ts
FROM all_messages
WHERE topic = 'orders'
