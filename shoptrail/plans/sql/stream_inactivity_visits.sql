-- uses: visit_rows
SELECT user_id, min(action_time) AS start_time, max(action_time) AS end_time,
    count(*) AS actions, bool_or(is_payment) AS paid
FROM visit_rows
GROUP BY user_id, visit_no
