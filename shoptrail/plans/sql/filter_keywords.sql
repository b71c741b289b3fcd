-- uses: session_user_join, dated_rows
SELECT * FROM session_user_join
WHERE session_id IN (
    SELECT session_id FROM dated_rows
    WHERE search_keyword IN ('ledreve', 'tithozor', 'zilelzi', '棠屿棠绮')
)
