-- uses: session_rows
SELECT session_id, min(user_id) AS user_id,
    min(action_time) AS start_time, max(action_time) AS end_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length,
    list_sort(list_distinct(list(search_keyword))) AS search_keywords,
    list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM session_rows
GROUP BY session_id
