-- uses: session_user_join
SELECT * FROM session_user_join
WHERE professional IN ('clerk', 'student', 'engineer', 'teacher', 'shop keeper')
