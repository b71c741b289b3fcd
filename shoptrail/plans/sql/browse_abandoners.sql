-- uses: user_rows, product_mentions
SELECT * FROM (
    SELECT user_id, product_id, count(DISTINCT day) AS click_days,
        min(action_time) AS first_click, max(action_time) AS last_click
    FROM user_rows JOIN user_info USING (user_id) JOIN product_info ON product_id = click_product_id
    GROUP BY ALL
) AS interest
WHERE click_days >= 2 AND NOT EXISTS (
    FROM product_mentions AS bought
    WHERE kind <> 'click' AND bought.user_id = interest.user_id
        AND bought.product_id = interest.product_id AND bought.action_time >= first_click
)
