WITH versions AS (
    SELECT *, 'old' AS version FROM model_rows
    UNION ALL SELECT *, 'new' FROM seed_rows WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-03-05'
)
SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date, version
FROM versions
WHERE version = if(EXISTS (SELECT 1 FROM versions WHERE version = 'new' AND item_id < 0), 'old', 'new')
GROUP BY item_id, version
