WITH prod AS (
    SELECT id, event_date, list_sort(list(item_id)) AS items FROM model_rows GROUP BY ALL
), dev AS (
    SELECT id, event_date, list_sort(list(item_id)) AS items
    FROM seed_rows
    WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-29'
    GROUP BY ALL
)
SELECT coalesce(prod.id, dev.id) AS id, coalesce(prod.event_date, dev.event_date) AS event_date,
       CASE WHEN prod.items IS NULL THEN 'added' WHEN dev.items IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(prod.items), 0) AS prod_rows, coalesce(len(dev.items), 0) AS dev_rows,
       list_min(prod.items) AS prod_item_id, list_min(dev.items) AS dev_item_id
FROM prod FULL JOIN dev ON prod.id IS NOT DISTINCT FROM dev.id AND prod.event_date = dev.event_date
WHERE prod.items IS DISTINCT FROM dev.items
