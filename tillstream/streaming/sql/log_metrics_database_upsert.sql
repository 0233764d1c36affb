WITH timed AS (
    SELECT *, broker_ts >= TIMESTAMPTZ '2026-04-15 00:00:00+00' AS batch,
           date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM decoded_logs
    WHERE event_ts IS NOT NULL
), watermarks AS (
    SELECT batch, max(max(event_ts)) OVER earlier - INTERVAL 5 MINUTE AS watermark
    FROM timed
    GROUP BY batch
    WINDOW earlier AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, window_end, action, page, count(*) AS cnt
FROM timed JOIN watermarks USING (batch)
WHERE watermark IS NULL OR window_end > watermark
GROUP BY ALL
