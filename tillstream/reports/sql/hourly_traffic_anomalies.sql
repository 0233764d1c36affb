WITH calendar AS (
    SELECT action, unnest(range(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-04-13 00:00:00+00',
                                INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT action FROM log_history WHERE action IS NOT NULL)
), counts AS (
    SELECT action, hour_start, count(event_ts) AS cnt, (median(cnt) OVER week_before)::BIGINT AS baseline
    FROM calendar
    LEFT JOIN (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM log_history) USING (action, hour_start)
    GROUP BY action, hour_start
    WINDOW week_before AS (
        PARTITION BY action, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN cnt >= 3 * baseline THEN 'spike' WHEN 3 * cnt <= baseline THEN 'drop' END AS kind
FROM counts
WHERE hour_start >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND baseline >= 5 AND kind IS NOT NULL
