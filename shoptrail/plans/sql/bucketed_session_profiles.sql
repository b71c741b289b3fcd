-- uses: session_rollup
SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
    age, professional, city, sex
FROM session_rollup JOIN user_info USING (user_id)
