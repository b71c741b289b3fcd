-- uses: paths
WITH sessions AS (
    SELECT arg_min(page_id, step) AS landing_page, bool_or(is_payment) AS paid,
        date_diff('second', min(action_time), first_order) AS seconds_to_order,
        sum((action_time < first_order)::INT) AS rows_before_order
    FROM (
        SELECT *, min(action_time) FILTER (is_order) OVER (PARTITION BY session_id) AS first_order
        FROM paths
    )
    GROUP BY session_id, first_order
)
SELECT landing_page, count(*) AS sessions, count(seconds_to_order) AS ordering_sessions,
    count(*) FILTER (paid) AS paying_sessions, count(seconds_to_order) / count(*) AS order_rate,
    avg(seconds_to_order) AS avg_seconds_to_order, avg(rows_before_order) AS avg_rows_before_order
FROM sessions
GROUP BY landing_page
