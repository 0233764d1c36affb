WITH timed AS (
    SELECT date_trunc('minute', event_ts) AS minute_start, epoch_us(broker_ts) // 10000000 AS batch,
           max(event_ts) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until
    FROM decoded_logs
    WHERE event_ts IS NOT NULL
)
SELECT delay_minutes, count(minute_start) AS messages, count(*) FILTER (late) AS dropped,
       count(DISTINCT minute_start) FILTER (late) AS minutes_affected
FROM (
    SELECT *, minute_start + INTERVAL 1 MINUTE <= seen_until - to_minutes(delay_minutes) AS late
    FROM (VALUES (1), (5), (15), (60), (1440)) delays(delay_minutes) LEFT JOIN timed ON true
)
GROUP BY ALL
