WITH ranked AS (
    SELECT event_ts::DATE AS sale_date,
           row_number() OVER (PARTITION BY sale_date ORDER BY sum(amount) DESC, product_id)::INTEGER AS place,
           product_id, count(*) AS sale_count, sum(amount) AS revenue
    FROM single_sales
    WHERE product_id IS NOT NULL AND amount IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY sale_date, product_id
)
SELECT today.*, yesterday.place AS previous_place
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.product_id = today.product_id AND yesterday.sale_date = today.sale_date - 1
WHERE today.place <= 10
