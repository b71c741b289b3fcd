-- uses: actions, product_mentions
SELECT kind, missing_id, count(*) AS uses,
    min(action_time) AS first_time, max(action_time) AS last_time
FROM (
    SELECT 'user' AS kind, user_id AS missing_id, action_time
    FROM actions ANTI JOIN user_info USING (user_id)
    UNION ALL
    SELECT 'city', city_id, action_time FROM actions ANTI JOIN city_info USING (city_id)
    UNION ALL
    SELECT 'product', product_id, action_time
    FROM product_mentions ANTI JOIN product_info USING (product_id)
)
WHERE missing_id <> -1
GROUP BY ALL
