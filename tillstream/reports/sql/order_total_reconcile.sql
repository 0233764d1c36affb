SELECT *, CASE WHEN computed_total IS NULL OR max_total IS NULL THEN 'incomplete'
               WHEN min_total = computed_total AND max_total = computed_total THEN 'ok'
               ELSE 'mismatch' END AS verdict
FROM (
    SELECT order_number, count(*) AS line_count,
           if(bool_or(price IS NULL OR quantity IS NULL), NULL, sum(price::DECIMAL(20, 2) * quantity))
               AS computed_total,
           min(total) AS min_total, max(total) AS max_total
    FROM order_history
    WHERE status = 'created' AND order_number IS NOT NULL
    GROUP BY ALL
)
