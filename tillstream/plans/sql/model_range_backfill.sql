SELECT * FROM seed_rows WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-02-14'
