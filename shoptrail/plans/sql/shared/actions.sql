-- The typed log, with the raw date text kept as logged.
SELECT
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
        THEN try_cast(date AS DATE) END AS date,
    nullif(user_id, -1) AS user_id,
    session_id,
    page_id,
    CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND action_time NOT LIKE '0000%'
        THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
    nullif(search_keyword, '') AS search_keyword,
    nullif(click_category_id, -1) AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    lists[1] AS order_category_ids,
    lists[2] AS order_product_ids,
    lists[3] AS pay_category_ids,
    lists[4] AS pay_product_ids,
    city_id,
    logged
FROM (
    SELECT *, date AS logged,
        [
            [
                try_cast(entry AS BIGINT) FOR entry IN string_split(coalesce(list, ''), ',')
                IF regexp_full_match(entry, ' *[0-9]{1,18} *')
            ]
            FOR list IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]
        ] AS lists
    FROM user_visit_action
)
