SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM user_visit_action
WHERE click_category_id <> -1 AND session_id <> ''
GROUP BY ALL
