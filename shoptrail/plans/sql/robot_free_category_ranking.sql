-- uses: category_mentions, category_ranking, robot_sessions
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
    AS rank, *
FROM (
    SELECT category_id,
        count(*) FILTER (kind = 'click' AND peak_rows IS NULL) AS click_count,
        count(*) FILTER (kind = 'order' AND peak_rows IS NULL) AS order_count,
        count(*) FILTER (kind = 'pay' AND peak_rows IS NULL) AS pay_count,
        count(peak_rows) FILTER (kind = 'click') AS excluded_clicks
    FROM category_mentions LEFT JOIN robot_sessions USING (session_id)
    GROUP BY category_id
)
JOIN (SELECT category_id, rank AS raw_rank FROM category_ranking) USING (category_id)
