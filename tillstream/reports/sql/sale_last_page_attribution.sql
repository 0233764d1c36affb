SELECT sale_id, s.user_id, amount, page, v.event_ts AS viewed_ts
FROM single_sales s
LEFT JOIN (SELECT * FROM log_history WHERE action = 'page_view' AND page IS NOT NULL) v
    ON v.user_id = s.user_id AND v.event_ts BETWEEN s.event_ts - INTERVAL 1 HOUR AND s.event_ts
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY v.event_ts DESC, page) = 1
