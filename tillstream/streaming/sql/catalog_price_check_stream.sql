SELECT topic, kafka_partition, kafka_offset, product_id, charged, price AS list_price,
       CASE WHEN price IS NULL THEN 'unknown_product' WHEN charged IS NULL THEN 'no_price'
            WHEN charged <> price THEN 'wrong_price' END AS problem
FROM (
    SELECT 'sales' AS topic, kafka_partition, kafka_offset, product_id, amount AS charged FROM decoded_sales
    UNION ALL SELECT 'orders', kafka_partition, kafka_offset, product_id, price FROM decoded_orders
) LEFT JOIN product_prices USING (product_id)
WHERE product_id IS NOT NULL AND problem IS NOT NULL
