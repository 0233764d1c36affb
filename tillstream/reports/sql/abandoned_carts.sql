SELECT user_id, event_ts::DATE AS cart_date, count(*) AS abandoned_adds, max(event_ts) AS last_add_ts
FROM (SELECT DISTINCT * FROM log_history) added
WHERE action = 'add_to_cart' AND user_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2026-04-12 00:00:00+00'
  AND NOT EXISTS (
      SELECT 1 FROM log_history paid
      WHERE paid.user_id = added.user_id AND paid.action = 'payment'
        AND paid.event_ts BETWEEN added.event_ts AND added.event_ts + INTERVAL 24 HOUR)
GROUP BY ALL
