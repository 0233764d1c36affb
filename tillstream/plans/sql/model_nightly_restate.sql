WITH restated AS (
    SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date
    FROM (
        SELECT * FROM model_rows WHERE NOT event_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-29'
        UNION ALL SELECT * FROM seed_rows WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-29'
    )
    GROUP BY item_id
), earlier AS (
    SELECT item_id AS earlier_item_id, count(DISTINCT id) AS num_orders_before FROM model_rows GROUP BY item_id
)
SELECT restated.*, num_orders_before, coalesce(min(item_id) OVER () >= 0, true) AS published
FROM restated LEFT JOIN earlier ON item_id IS NOT DISTINCT FROM earlier_item_id
