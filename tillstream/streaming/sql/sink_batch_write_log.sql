WITH clocks AS (
    SELECT broker_ts::DATE AS batch_date,
           max(max(event_ts)) OVER (ORDER BY broker_ts::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 MINUTE AS watermark
    FROM decoded_logs
    GROUP BY broker_ts::DATE
), judged AS (
    SELECT batch_date, date_trunc('minute', event_ts) AS minute, action, page,
           coalesce(minute + INTERVAL 1 MINUTE <= watermark, false) AS late
    FROM decoded_logs JOIN clocks ON batch_date = broker_ts::DATE
)
SELECT 'logs' AS topic, batch_date, count(*) AS rows_read, count(*) - count(minute) AS rows_skipped,
       count(*) FILTER (late) AS rows_late,
       count(DISTINCT (minute, action, page)) FILTER (minute IS NOT NULL AND NOT late) AS rows_written
FROM judged GROUP BY batch_date
UNION ALL
SELECT 'orders', broker_ts::DATE, count(*), count(*) - count(order_id), 0, count(DISTINCT order_id)
FROM decoded_orders GROUP BY broker_ts::DATE
UNION ALL
SELECT 'sales', broker_ts::DATE, count(*), 0, 0, count(*) FROM sale_messages GROUP BY broker_ts::DATE
