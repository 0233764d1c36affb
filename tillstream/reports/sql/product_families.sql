WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM basket_pairs
    WHERE together >= 2 AND 20 * together >= baskets_a + baskets_b - together
), reach(product_id, here) AS (
    SELECT product_id, product_id FROM basket_items
    UNION SELECT product_id, there FROM reach JOIN links USING (here)
)
SELECT product_id, min(here) AS family_id, count(*) OVER (PARTITION BY min(here)) AS family_size
FROM reach
GROUP BY product_id
