-- uses: session_user_join
SELECT * FROM session_user_join WHERE age BETWEEN 20 AND 50
