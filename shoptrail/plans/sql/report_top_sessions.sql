-- uses: top_sessions_per_category, top_categories
SELECT 'nightly' AS taskid, category_id AS categoryid, session_id AS sessionid,
    click_count AS clickcount
FROM top_sessions_per_category SEMI JOIN top_categories USING (category_id)
