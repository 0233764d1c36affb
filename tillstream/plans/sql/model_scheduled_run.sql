WITH due AS (
    SELECT day::DATE AS event_date
    FROM generate_series(DATE '2020-01-01', DATE '2020-02-29', INTERVAL 1 DAY) days(day)
    WHERE NOT EXISTS (
        SELECT 1 FROM model_intervals
        WHERE model_name = 'incremental_model' AND day BETWEEN start_date AND end_date)
)
SELECT item_id, count(DISTINCT id) AS num_orders, min(event_date) AS first_event_date,
       coalesce(min(item_id) OVER () >= 0, true) AS published
FROM (
    SELECT * FROM model_rows ANTI JOIN due USING (event_date)
    UNION ALL SELECT * FROM seed_rows SEMI JOIN due USING (event_date)
)
GROUP BY item_id
