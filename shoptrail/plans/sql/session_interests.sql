-- uses: session_rollup
SELECT session_id, search_keywords, click_category_ids FROM session_rollup
