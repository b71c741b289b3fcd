-- uses: session_user_join, filter_sessions_by_profile, filter_sessions_by_interest
SELECT * FROM session_user_join
SEMI JOIN filter_sessions_by_profile USING (session_id)
SEMI JOIN filter_sessions_by_interest USING (session_id)
