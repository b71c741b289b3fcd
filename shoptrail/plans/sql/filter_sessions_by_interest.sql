-- uses: dated_sessions, filter_keywords, filter_categories
SELECT * FROM dated_sessions
SEMI JOIN filter_keywords USING (session_id)
SEMI JOIN filter_categories USING (session_id)
