WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS week
    FROM log_history
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_users
