-- uses: user_rows
SELECT user_id, min(day) AS first_day, count(*) AS offences, max(clicks) AS max_clicks
FROM (
    SELECT user_id, day, count(click_product_id) AS clicks
    FROM user_rows
    GROUP BY user_id, day, click_product_id
)
WHERE clicks >= 100
GROUP BY user_id
