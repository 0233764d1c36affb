SELECT model, item_id, count(*) AS bad_rows, min(event_date) AS first_date, max(event_date) AS last_date
FROM (
    SELECT 'seed' AS model, item_id, event_date FROM seed_rows
    UNION ALL SELECT 'incremental', item_id, event_date FROM model_rows
    UNION ALL SELECT 'full', item_id, min(event_date) FROM model_rows GROUP BY item_id
)
WHERE item_id < 0
GROUP BY ALL
