-- uses: paths
SELECT session_id, step, page_id AS from_page, next_page AS to_page, action_time AS from_time,
    dwell AS seconds
FROM paths
WHERE next_page IS NOT NULL
