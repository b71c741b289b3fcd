-- uses: session_user_join
SELECT * FROM session_user_join WHERE sex = 'female'
