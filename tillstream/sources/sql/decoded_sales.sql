-- The messages of the sales topic with their declared fields.
SELECT doc ->> '$.sale_id' AS sale_id,
       CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.product_id' AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(doc ->> '$.amount', '[-+.eE0-9]+')
            THEN TRY_CAST(doc ->> '$.amount' AS DECIMAL(10, 2)) END AS amount,
       event_ts, kafka_offset, kafka_partition, kafka_topic, broker_ts
FROM all_messages
WHERE topic = 'sales'
