-- Every two products that share a basket, with the baskets of both and of each.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b
FROM counted a JOIN counted b ON a.order_number = b.order_number AND a.product_id < b.product_id
GROUP BY ALL
