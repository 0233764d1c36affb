SELECT *, together * (SELECT count(DISTINCT order_number) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE together >= 2
