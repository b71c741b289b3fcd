-- uses: session_user_join, dated_rows
SELECT * FROM session_user_join
WHERE session_id IN (SELECT session_id FROM dated_rows WHERE click_category_id IN (22, 44, 62, 67))
