SELECT date, count(*) AS actions, count(DISTINCT nullif(session_id, '')) AS sessions,
    count(*) FILTER (nullif(user_id, -1) IN (SELECT user_id FROM user_info)) AS listed_user_actions,
    count(*) FILTER (nullif(click_product_id, -1) IN (SELECT product_id FROM product_info))
        AS listed_product_clicks
FROM user_visit_action
GROUP BY date
