-- uses: dated_sessions
SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
    age, professional, city, sex
FROM dated_sessions JOIN user_info USING (user_id)
