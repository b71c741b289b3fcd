-- uses: user_rows
WITH purchases AS (
    SELECT DISTINCT user_id, action_time AS pay_time, unnest(pay_product_ids) AS product_id
    FROM user_rows
),
touches AS (SELECT DISTINCT user_id, click_product_id, action_time, page_id FROM user_rows),
paired AS (
    SELECT page_id, count(*) OVER purchase AS touches,
        row_number() OVER (purchase ORDER BY action_time, page_id) AS place
    FROM purchases
    LEFT JOIN touches ON touches.user_id = purchases.user_id AND click_product_id = product_id
        AND action_time BETWEEN pay_time - INTERVAL 7 DAYS AND pay_time
    WINDOW purchase AS (PARTITION BY purchases.user_id, product_id, pay_time)
)
SELECT page_id, count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = touches) AS last_touch, sum(1 / touches) AS linear_credit
FROM paired
GROUP BY page_id
