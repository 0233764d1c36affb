SELECT order_number, product_id, user_id, status, event_ts AS since, waited // 3600000000 AS hours_waiting
FROM (
    SELECT *, epoch_us(TIMESTAMPTZ '2026-04-13 00:00:00+00') - epoch_us(event_ts) AS waited
    FROM item_events
    WHERE waited > 0
    QUALIFY row_number() OVER (PARTITION BY order_number, product_id ORDER BY event_ts DESC, order_id DESC) = 1
)
WHERE status IN ('created', 'paid', 'shipped') AND waited > 72 * 3600000000
