-- uses: category_mentions, task_sessions, validate_tasks
SELECT task_id,
    row_number() OVER (
        PARTITION BY task_id
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    * EXCLUDE (task_id)
FROM (
    SELECT task_id, category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_mentions JOIN task_sessions USING (session_id) JOIN validate_tasks USING (task_id)
    WHERE action_time IS NOT NULL AND logged > start_date::VARCHAR AND logged < end_date::VARCHAR
    GROUP BY ALL
)
QUALIFY rank <= 10
