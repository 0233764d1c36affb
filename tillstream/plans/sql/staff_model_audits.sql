SELECT *, count(*) AS copies
FROM (
    SELECT 'salary_non_negative' AS audit, * FROM staff_salaries WHERE salary < 0
    UNION ALL SELECT 'not_null', * FROM staff_salaries WHERE id IS NULL OR name IS NULL
    UNION ALL SELECT 'unique_values', * FROM staff_salaries QUALIFY count(*) OVER (PARTITION BY id) > 1
)
GROUP BY ALL
