WITH missing AS (
    SELECT model_name, day, day - row_number() OVER (PARTITION BY model_name ORDER BY day)::INTEGER AS run
    FROM (
        SELECT model_name, unnest(generate_series(DATE '2020-01-01', DATE '2020-02-29', INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT DISTINCT model_name FROM model_intervals)
    ) wanted
    WHERE NOT EXISTS (
        SELECT 1 FROM model_intervals done
        WHERE done.model_name = wanted.model_name AND day BETWEEN start_date AND end_date)
)
SELECT *, (SELECT count(*) FROM seed_rows WHERE event_date BETWEEN first_day AND last_day) AS waiting_rows
FROM (
    SELECT model_name, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
    FROM missing
    GROUP BY model_name, run
)
