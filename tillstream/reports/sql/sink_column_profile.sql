WITH declared AS (
    SELECT 'log_history' AS table_name, column_name, column_type FROM (DESCRIBE log_history)
    UNION ALL SELECT 'sale_history', column_name, column_type FROM (DESCRIBE sale_history)
    UNION ALL SELECT 'order_history', column_name, column_type FROM (DESCRIBE order_history)
), cells AS (
    SELECT 'log_history' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM log_history) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sale_history', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sale_history) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_history', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_history) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value)::INTEGER) FILTER (column_type = 'VARCHAR') AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
