SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT user_id, (DATE '2026-04-13' - max(event_ts)::DATE)::INTEGER AS recency_days, count(*) AS frequency,
           coalesce(sum(amount), 0) AS monetary
    FROM single_sales
    WHERE user_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2026-04-13 00:00:00+00'
    GROUP BY user_id
)
