SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date,
       coalesce(min(item_id) OVER () >= 0, true) AS published
FROM seed_rows
WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-29'
GROUP BY item_id
