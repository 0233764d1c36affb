SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date
FROM model_rows
GROUP BY item_id
