SELECT * FROM (
    SELECT *, list_filter([
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
            AND try_cast(date AS DATE) IS NOT NULL THEN NULL ELSE 'date' END,
        CASE WHEN session_id <> '' THEN NULL ELSE 'session' END,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3])(:[0-5]\d){2}')
            AND action_time NOT LIKE '0000%'
            AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN NULL ELSE 'time' END,
        CASE WHEN list_bool_or([
            NOT regexp_full_match(entry, ' *[0-9]{0,18} *')
            FOR entry IN string_split(concat_ws(',',
                order_category_ids, order_product_ids, pay_category_ids, pay_product_ids), ',')
        ]) THEN 'list' END
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM user_visit_action
)
WHERE len(faults) > 0
