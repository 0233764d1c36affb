SELECT id, item_id, event_date, list_price, count(*) AS copies
FROM (
    SELECT id, item_id, event_date, price AS list_price
    FROM seed_rows LEFT JOIN product_prices ON product_id = item_id
    WHERE event_date BETWEEN '2020-02-21' AND '2020-02-29'
    UNION ALL
    SELECT id, item_id, event_date, NULL FROM model_rows WHERE event_date NOT BETWEEN '2020-02-21' AND '2020-02-29'
)
GROUP BY ALL
