WITH kept AS (SELECT window_start, action, page, max(cnt) AS cnt FROM metric_history GROUP BY ALL),
recounted AS (
    SELECT date_trunc('minute', event_ts) AS window_start, action, page, count(*) AS cnt
    FROM (SELECT event_ts, action, page FROM log_history UNION ALL SELECT event_ts, action, page FROM decoded_logs)
    WHERE event_ts >= (SELECT min(window_start) FROM metric_history)
      AND event_ts < (SELECT max(window_end) FROM metric_history)
    GROUP BY ALL
)
SELECT coalesce(k.window_start, r.window_start) AS window_start, coalesce(k.action, r.action) AS action,
       coalesce(k.page, r.page) AS page, coalesce(k.cnt, 0) AS stored_cnt, coalesce(r.cnt, 0) AS actual_cnt
FROM kept k
FULL JOIN recounted r
  ON k.window_start = r.window_start AND k.action IS NOT DISTINCT FROM r.action AND k.page IS NOT DISTINCT FROM r.page
WHERE stored_cnt <> actual_cnt
