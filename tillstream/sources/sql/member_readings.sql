-- Each member that is a declared field or a renamed one, as it was sent and with its value if that is readable.
WITH declared AS (
    SELECT 'sales' AS topic, unnest(['sale_id', 'user_id', 'product_id', 'amount', 'timestamp']) AS field_name
    UNION ALL SELECT 'logs', unnest(['log_id', 'user_id', 'action', 'page', 'timestamp'])
    UNION ALL SELECT 'orders', unnest(
        ['order_id', 'order_number', 'user_id', 'product_id', 'quantity', 'price', 'status', 'total', 'timestamp'])
), members AS MATERIALIZED (
    SELECT topic, kafka_partition, kafka_offset, doc, member_name, field_name
    FROM (SELECT *, unnest(json_keys(doc)) AS member_name FROM all_messages) JOIN declared USING (topic)
    WHERE regexp_full_match(member_name, '\w+') AND lower(replace(member_name, '_', '')) = replace(field_name, '_', '')
)
SELECT *, doc ->> ('/' || member_name) AS sent, json_type(doc, '/' || member_name) AS kind,
       CASE WHEN field_name IN ('user_id', 'product_id')
            THEN if(kind IN ('BIGINT', 'UBIGINT'), TRY_CAST(sent AS BIGINT)::VARCHAR, NULL)
            WHEN field_name = 'quantity'
            THEN if(kind IN ('BIGINT', 'UBIGINT'), TRY_CAST(sent AS INTEGER)::VARCHAR, NULL)
            WHEN field_name IN ('amount', 'price', 'total')
            THEN if(regexp_full_match(sent, '[-+.eE0-9]+'), TRY_CAST(sent AS DECIMAL(10, 2))::VARCHAR, NULL)
            WHEN field_name = 'timestamp'
            THEN if(regexp_matches(sent, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d'),
                    strftime(TRY_CAST(sent AS TIMESTAMPTZ), '%Y-%m-%dT%H:%M:%S.%fZ'), NULL)
            WHEN kind = 'VARCHAR' THEN sent END AS value
FROM members
