-- With no rollback production has the second change, with one the first, and with two what it started with.
WITH fresh AS (SELECT DISTINCT * FROM seed_rows WHERE event_date BETWEEN '2020-01-01' AND '2020-03-05' AND item_id > 0)
SELECT rollbacks, item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date,
       count(*) AS stored_rows
FROM (
    SELECT 0 AS rollbacks, min(id) AS id, item_id, event_date FROM fresh GROUP BY item_id, event_date
    UNION ALL SELECT 1, id, item_id, event_date FROM fresh
    UNION ALL SELECT 2, id, item_id, event_date FROM model_rows
)
GROUP BY ALL
