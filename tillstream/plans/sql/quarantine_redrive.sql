WITH readings AS (
    SELECT *, member_name = field_name AS as_declared,
           CASE WHEN kind <> 'VARCHAR' OR NOT regexp_full_match(sent, '[+-]?\d+') THEN NULL
                WHEN field_name IN ('user_id', 'product_id') THEN TRY_CAST(sent AS BIGINT)::VARCHAR
                WHEN field_name = 'quantity' THEN TRY_CAST(sent AS INTEGER)::VARCHAR END AS unquoted
    FROM member_readings
), fields AS (
    SELECT topic, kafka_partition, kafka_offset, field_name,
           field_name IN ('sale_id', 'order_id', 'log_id') AS is_id,
           bool_or(as_declared AND sent IS NOT NULL) AS was_sent,
           max(value) FILTER (as_declared) AS decoded,
           coalesce(max(coalesce(value, unquoted)) FILTER (as_declared), arg_min(value, member_name)) AS mended
    FROM readings
    GROUP BY topic, kafka_partition, kafka_offset, field_name
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN bool_or(was_sent AND decoded IS NULL) THEN 'bad_field'
            WHEN max(decoded) FILTER (is_id) IS NULL THEN 'no_id' END AS reason,
       max(mended) FILTER (is_id) AS event_id,
       (max(mended) FILTER (field_name = 'user_id'))::BIGINT AS user_id,
       (max(mended) FILTER (field_name = 'timestamp'))::TIMESTAMPTZ AS event_ts
FROM fields
GROUP BY topic, kafka_partition, kafka_offset
HAVING reason IS NOT NULL AND event_id IS NOT NULL AND NOT bool_or(was_sent AND mended IS NULL)
