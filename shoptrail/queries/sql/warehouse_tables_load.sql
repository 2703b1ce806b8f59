WITH cells AS (
    SELECT 'user_visit_action' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_visit_action)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'city_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM city_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
layouts (table_name, column_names) AS (
    SELECT 'user_visit_action', list(column_name) FROM (DESCRIBE user_visit_action)
    UNION ALL SELECT 'user_info', list(column_name) FROM (DESCRIBE user_info)
    UNION ALL SELECT 'product_info', list(column_name) FROM (DESCRIBE product_info)
    UNION ALL SELECT 'city_info', list(column_name) FROM (DESCRIBE city_info)
)
SELECT
    table_name,
    column_name,
    list_position(column_names, column_name) AS column_position,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM (SELECT *, unnest(column_names) AS column_name FROM layouts)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_position
