-- uses: visit_rows
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
    count(*) AS actions, count(DISTINCT nullif(session_id, '')) AS session_ids
FROM visit_rows
GROUP BY ALL
