-- uses: actions, top_categories
SELECT click_category_id AS category_id, session_id, user_id, action_time
FROM actions
WHERE click_category_id IN (SELECT category_id FROM top_categories)
