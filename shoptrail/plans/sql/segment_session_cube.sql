-- uses: session_rollup, session_rows
SELECT grouping(sex, professional, city)::INT AS rolled_up, sex, professional, city,
    count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (session_id IN (SELECT session_id FROM session_rows WHERE is_payment))
        AS paying_sessions,
    avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
FROM session_rollup JOIN user_info USING (user_id)
GROUP BY CUBE (sex, professional, city)
HAVING count(*) > 0
