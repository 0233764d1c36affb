SELECT model, id, event_date, count(*) AS copies,
       count(DISTINCT item_id) + bool_or(item_id IS NULL)::INTEGER AS item_ids
FROM (SELECT 'seed' AS model, * FROM seed_rows UNION ALL SELECT 'incremental', * FROM model_rows)
GROUP BY ALL
HAVING count(*) > 1
