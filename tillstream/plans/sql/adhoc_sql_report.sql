SELECT page, action, count(*) AS events, count(DISTINCT user_id) AS users,
       row_number() OVER (ORDER BY page, action NULLS LAST)::INTEGER AS sort_position
FROM log_history
WHERE starts_with(page, 'c')
GROUP BY page, action
