WITH reached AS (
    SELECT order_number, product_id, status, min(event_ts) AS reached_ts FROM item_events GROUP BY ALL
), stages(stage, opens, closes) AS (
    VALUES ('payment', 'created', 'paid'), ('shipping', 'paid', 'shipped'), ('delivery', 'shipped', 'delivered')
), weeks AS (
    SELECT stage, date_trunc('week', b.reached_ts)::DATE AS week_start, count(*) AS item_count,
           list_sort(list((epoch_us(b.reached_ts) - epoch_us(a.reached_ts)) // 1000000)) AS durations
    FROM reached a JOIN reached b USING (order_number, product_id)
    JOIN stages ON a.status = opens AND b.status = closes
    WHERE b.reached_ts >= a.reached_ts
    GROUP BY ALL
)
SELECT stage, week_start, item_count, durations[(item_count + 1) // 2] AS p50_seconds,
       durations[(95 * item_count + 99) // 100] AS p95_seconds, durations[item_count] AS max_seconds
FROM weeks
