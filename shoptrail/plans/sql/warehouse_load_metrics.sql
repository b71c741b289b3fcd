-- uses: quarantine_bad_actions, products
SELECT 'user_visit_action' AS table_name, 'rows' AS metric, count(*) AS value FROM user_visit_action
UNION ALL
SELECT 'user_visit_action', fault || '_faults',
    (SELECT count(*) FROM quarantine_bad_actions WHERE list_contains(faults, fault))
FROM unnest(['date', 'session', 'time', 'list']) AS kinds(fault)
UNION ALL SELECT 'user_visit_action', 'faulty_actions', count(*) FROM quarantine_bad_actions
UNION ALL SELECT 'user_info', 'rows', count(*) FROM user_info
UNION ALL SELECT 'user_info', 'age_faults', count(*) FROM user_info WHERE coalesce(age, -1) < 0
UNION ALL SELECT 'product_info', 'rows', count(*) FROM product_info
UNION ALL SELECT 'product_info', 'status_faults', count(*) FROM products WHERE status IS NULL
