SELECT *, count(*) AS copies
FROM (
    SELECT * FROM model_rows WHERE event_date NOT BETWEEN DATE '2020-01-01' AND DATE '2020-01-05'
    UNION ALL SELECT * FROM seed_rows WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-05'
)
GROUP BY ALL
