SELECT *, paid_value - refunded_value AS net_value, sum(net_value) OVER (ORDER BY booking_date) AS running_net
FROM (
    SELECT event_ts::DATE AS booking_date,
           coalesce(sum(value) FILTER (status = 'paid'), 0) AS paid_value,
           coalesce(sum(value) FILTER (status = 'refunded'), 0) AS refunded_value,
           coalesce(sum(value) FILTER (status = 'lost'), 0) AS lost_value
    FROM (SELECT *, price::DECIMAL(20, 2) * quantity AS value FROM order_history)
    WHERE status IN ('paid', 'refunded', 'lost') AND event_ts IS NOT NULL
    GROUP BY ALL
)
