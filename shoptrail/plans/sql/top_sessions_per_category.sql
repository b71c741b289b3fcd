-- uses: category_session_clicks
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank,
    session_id, click_count,
    click_count / sum(click_count) OVER (PARTITION BY category_id) AS click_share
FROM category_session_clicks
QUALIFY rank <= 10
