SELECT event_ts::DATE AS event_date, product_id, status, count(*) AS events,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM order_history
WHERE event_ts::DATE BETWEEN '2026-03-02' AND '2026-04-13' AND product_id IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
