WITH calendar AS (
    SELECT day::DATE AS snapshot_date, unnest(['created', 'paid', 'shipped']) AS status
    FROM generate_series(DATE '2026-03-02', DATE '2026-04-12', INTERVAL 1 DAY) days(day)
), states AS (
    SELECT snapshot_date, item_events.*
    FROM (SELECT DISTINCT snapshot_date FROM calendar) JOIN item_events ON event_ts::DATE <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, order_number, product_id ORDER BY event_ts DESC, order_id DESC) = 1
)
SELECT snapshot_date, status, count(order_id) AS open_items,
       coalesce(sum(price::DECIMAL(20, 2) * quantity), 0) AS open_value
FROM calendar LEFT JOIN states USING (snapshot_date, status)
GROUP BY ALL
