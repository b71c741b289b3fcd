-- uses: task_rows, validate_tasks
-- The sessions of each valid request's audience.
SELECT task_id, session_id, start_time, visit_length, step_length
FROM (
    SELECT task_id, session_id, min(user_id) AS user_id, min(action_time) AS start_time,
        date_diff('second', min(action_time), max(action_time)) AS visit_length,
        count(*) AS step_length,
        list(DISTINCT search_keyword) AS searched, list(DISTINCT click_category_id) AS clicked
    FROM task_rows
    GROUP BY ALL
)
JOIN validate_tasks AS task USING (task_id)
JOIN user_info USING (user_id)
WHERE (start_age IS NULL OR age BETWEEN start_age AND end_age)
    AND (professionals = [] OR list_contains(professionals, professional))
    AND (cities = [] OR list_contains(cities, city))
    AND (task.sex IS NULL OR task.sex = user_info.sex)
    AND (keywords = [] OR list_has_any(keywords, searched))
    AND (category_ids = [] OR list_has_any(category_ids, clicked))
