WITH dated AS (SELECT *, event_ts::DATE AS day FROM order_history WHERE product_id IS NOT NULL),
third_run AS (
    SELECT count(*) > 0 AS blocked FROM dated WHERE status IS NULL AND day BETWEEN '2026-04-06' AND '2026-04-13'
)
SELECT product_id, status,
       CASE WHEN status IN ('created', 'paid', 'shipped') THEN false
            WHEN status IN ('delivered', 'cancelled', 'refunded', 'lost') THEN true END AS is_final,
       count(DISTINCT day) AS days, count(*) AS events, coalesce(sum(quantity), 0)::BIGINT AS units,
       blocked::INTEGER AS blocked_runs
FROM dated, third_run
WHERE status IS NOT NULL AND day BETWEEN '2026-03-02' AND if(blocked, DATE '2026-04-12', DATE '2026-04-13')
GROUP BY ALL
