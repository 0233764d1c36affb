SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS cumulative_revenue
FROM (
    SELECT product_id, price AS list_price, count(sale_id) AS sale_count, count(DISTINCT user_id) AS buyers,
           coalesce(sum(amount), 0) AS revenue, min(event_ts)::DATE AS first_sale_date
    FROM single_sales FULL JOIN product_prices USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
