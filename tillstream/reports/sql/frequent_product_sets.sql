WITH RECURSIVE held(order_number, products, baskets) AS (
    SELECT order_number, [product_id], 0::BIGINT FROM basket_items
    UNION ALL
    SELECT order_number, list_append(products, product_id), count(*) OVER (PARTITION BY products, product_id) AS n
    FROM held JOIN basket_items USING (order_number)
    WHERE product_id > products[-1]
    QUALIFY n >= 5
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, baskets
FROM held
WHERE len(products) > 1
