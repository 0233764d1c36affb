-- The messages of the logs topic with their declared fields.
SELECT doc ->> '$.log_id' AS log_id,
       CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS user_id,
       doc ->> '$.action' AS action,
       doc ->> '$.page' AS page,
       event_ts, kafka_offset, kafka_partition, kafka_topic, broker_ts
FROM all_messages
WHERE topic = 'logs'
