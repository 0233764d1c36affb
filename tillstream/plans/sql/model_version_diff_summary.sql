WITH prod AS (
    SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date FROM model_rows GROUP BY ALL
), dev AS (
    SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date
    FROM seed_rows
    WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-29'
    GROUP BY ALL
)
SELECT unnest(['num_orders', 'first_event_date', 'last_event_date']) AS column_name,
       unnest(['both', 'both', 'dev_only']) AS presence,
       unnest([count(*) FILTER (prod.num_orders = dev.num_orders),
               count(*) FILTER (prod.first_event_date = dev.first_event_date), NULL]) AS equal_rows,
       unnest([count(*) FILTER (prod.num_orders <> dev.num_orders),
               count(*) FILTER (prod.first_event_date <> dev.first_event_date), NULL]) AS different_rows,
       count(*) FILTER (dev.num_orders IS NULL) AS prod_only_rows,
       count(*) FILTER (prod.num_orders IS NULL) AS dev_only_rows
FROM prod FULL JOIN dev ON prod.item_id IS NOT DISTINCT FROM dev.item_id
