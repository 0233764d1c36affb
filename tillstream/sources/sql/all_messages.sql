-- The messages of all topics. `doc` is the payload if that is a well-formed JSON object.
WITH texts AS MATERIALIZED (
    SELECT *, TRY(decode(payload)) AS text
    FROM (
        SELECT 'sales' AS topic, * FROM sale_messages
        UNION ALL SELECT 'orders', * FROM order_messages
        UNION ALL SELECT 'logs', * FROM log_messages
    )
), objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc FROM texts
)
SELECT *,
       CASE WHEN regexp_matches(doc ->> '$.timestamp', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
            THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_ts
FROM objects
