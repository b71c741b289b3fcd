-- uses: user_rows
WITH favourites AS (
    SELECT user_id, click_category_id AS top_category_id
    FROM user_rows
    WHERE click_category_id IS NOT NULL
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, count(DISTINCT nullif(session_id, '')) AS sessions,
    count(DISTINCT day) AS active_days,
    count(*) FILTER (is_search) AS search_rows, count(*) FILTER (is_click) AS click_rows,
    count(*) FILTER (is_order) AS order_rows, count(*) FILTER (is_payment) AS payment_rows,
    min(action_time) AS first_time, max(action_time) AS last_time, top_category_id
FROM user_info LEFT JOIN user_rows USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category_id
