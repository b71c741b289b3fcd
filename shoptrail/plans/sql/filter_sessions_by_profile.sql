-- uses: filter_age, filter_professional, filter_city, filter_sex
SELECT session_id, user_id, age, professional, city, sex, start_time, visit_length, step_length
FROM filter_age
SEMI JOIN filter_professional USING (session_id)
SEMI JOIN filter_city USING (session_id)
SEMI JOIN filter_sex USING (session_id)
