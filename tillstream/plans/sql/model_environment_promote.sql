-- Version 0 is what production starts with; versions 1 and 2 are the builds of the two attempts.
WITH fresh AS (SELECT DISTINCT * FROM seed_rows WHERE event_date BETWEEN '2020-01-01' AND '2020-03-05'),
versions AS (
    SELECT version, item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date,
           count(*) AS stored_rows
    FROM (
        SELECT 0 AS version, id, item_id, event_date FROM model_rows
        UNION ALL SELECT 1, id, item_id, event_date FROM fresh
        UNION ALL SELECT 2, id, item_id, event_date FROM fresh WHERE item_id > 0
    )
    GROUP BY ALL
),
first_attempt AS (SELECT count(*) = 0 AS passed FROM fresh WHERE item_id < 0),
attempts AS (
    SELECT 1 AS attempt, passed AS promoted, 0 AS earlier, passed::INTEGER AS later FROM first_attempt
    UNION ALL SELECT 2, true, passed::INTEGER, 2 FROM first_attempt
)
SELECT attempt, item_id,
       CASE WHEN NOT bool_or(version = earlier) THEN 'added'
            WHEN NOT bool_or(version = attempt) THEN 'removed'
            WHEN count(DISTINCT (num_orders, first_event_date)) > 1 THEN 'changed'
            ELSE 'same' END AS change,
       promoted,
       max(num_orders) FILTER (version = later) AS num_orders,
       max(first_event_date) FILTER (version = later) AS first_event_date,
       max(stored_rows) FILTER (version = later) AS stored_rows
FROM attempts JOIN versions ON version IN (earlier, attempt)
GROUP BY attempt, item_id, promoted
