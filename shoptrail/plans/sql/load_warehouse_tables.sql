SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM (
    SELECT 'user_visit_action' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_visit_action)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_info)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_info)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
